"""Notices and standard paragraphs of common licences, by family, and sentences that grant none of them."""

from __future__ import annotations

#: Names, one-line notices, file headers and the paragraphs that identify a licence; gpl stands for all GNU licences.
TEMPLATES = {
    "apache": [
        "the Apache License", "the Apache 2.0 license",
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License."],
    "bsd": [
        "the BSD license",
        "Released under the BSD 3-Clause License.",
        "This software is licensed under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 License.",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0"],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "gpl": [
        "the GNU General Public License", "the GNU GPL",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
        "details.",
        "You should have received a copy of the GNU General Public License along with this program."],
    "mit": [
        "the MIT license",
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software."],
    "mpl": [
        "the Mozilla Public License",
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}

#: Sentences that speak of licences, rights or software without granting a known licence.
OTHERS = [
    "All rights reserved by the owner of this work.", "You need a driving license to rent this car.",
    "This work is part of a public project, version 3.", "Released on Friday under heavy rain.",
    "The general public is invited to the released work.", "The license of the pub was revoked.",
    "See the license file for the terms.", "This software is subject to export rules.",
    "Licensed under the terms of a separate agreement.", "The project file is in the public folder.",
    "Released under an unknown license.", "This work is licensed to the buyer only.",
    "The software is sold with a commercial license and may not be copied, modified or distributed.",
    "Permission is required from the school before any person may use the hall for the following purposes.",
    "The above conditions and the following list of names are part of the agreement between the parties.",
    "A copy of the report can be obtained from the office, with or without the documentation.",
    "The foundation published the second version of its software for the general public in the hope of more users.",
    "The institute trains students in source code and binary forms of music notation.",
]
