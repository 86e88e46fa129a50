"""Short notices by which works state their licence, by licence family."""

NOTICES = {
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Released under the terms of the GNU Affero General Public License.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "All-Rights-Reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced or distributed without the prior written permission of the "
        "publisher.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "This project is released under the terms of the Apache License 2.0.",
        "Apache License Version 2.0, January 2004",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "This software is distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Released under the CC BY-NC 4.0 license for noncommercial use only.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
        "version.",
        "Released under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "This project is licensed under the terms of the MIT license.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This work is in the public domain.",
    ],
}

#: How works state other licences; {} stands for the licence's name.
OTHER_NOTICES = [
    "Licensed under the {} License.",
    "Distributed under the {} licence.",
    "This work is released under the terms of the {} license, version 2.",
    "Use of this work is subject to the {} license agreement.",
    "Use of this text requires a license from {}.",
    "See the license file for the terms of use.",
    "Veröffentlicht unter der Lizenz {}.",
    "Publié sous licence {}.",
    "Publicado bajo la licencia {}.",
]

#: Names by which a notice may call a licence, as patterns in small letters.
NAMES = {
    "AGPL": r"affero general public licen[cs]e|\bagpl",
    "Apache-2.0": r"\bapache licen[cs]e|\bapache[- ]2",
    "BSD": r"\bbsd\b",
    "BSL-1.0": r"\bboost software licen[cs]e",
    "EPL-2.0": r"\beclipse public licen[cs]e",
    "GPL": r"\bgnu general public licen[cs]e|\bgpl",
    "ISC": r"\bisc licen[cs]e",
    "LGPL": r"lesser general public licen[cs]e|\blgpl",
    "MIT": r"\bmit licen[cs]e",
    "MPL-2.0": r"\bmozilla public licen[cs]e",
}
