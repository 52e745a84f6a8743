"""Wordings of common licenses: the passages that grant them, the headers that name them in files, and short notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str  # SPDX identifier
    needs: str  # words that a block must share with the text
    text: str


_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software "
    "Foundation, either version {1} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_ENDORSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)

# Passages of license texts and file headers, as their publishers word them.
PASSAGES = [
    Template("MIT", "permission sublicense", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")),
    Template("ISC", "permission fee", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.")),
    Template("BSD-2-Clause", "source binary", _BSD),
    Template("BSD-3-Clause", "source binary endorse", _BSD + _ENDORSE),
    Template("BSD-4-Clause", "source binary advertising endorse", _BSD + _ADVERTISING + _ENDORSE),
    Template("Apache-2.0", "apache 2.0", (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")),
    Template("Apache-2.0", "apache 2.0 january", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    Template("GPL-2.0", "general 2", _GNU.format("GNU General Public License", 2)),
    Template("GPL-3.0", "general 3", _GNU.format("GNU General Public License", 3)),
    Template("LGPL-2.1", "lesser 2.1", _GNU.format("GNU Lesser General Public License", 2.1)),
    Template("LGPL-3.0", "lesser 3", _GNU.format("GNU Lesser General Public License", 3)),
    Template("AGPL-3.0", "affero 3", _GNU.format("GNU Affero General Public License", 3)),
    Template("GPL-2.0", "general 2 june", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) Free Software Foundation, Inc."),
    Template("GPL-3.0", "general 3 june", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) Free Software Foundation, Inc."),
    Template("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("Unlicense", "public domain", (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute "
        "this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.")),
]

# The first words of each passage; a block starts where they stand.
OPENINGS = [
    "permission is hereby granted", "permission to use copy", "redistribution and use in", "licensed under the apache", "apache license version",
    "is free software you can redistribute", "gnu general public license version", "this source code form", "this is free and unencumbered",
]

_CC = "This work is licensed under a Creative Commons {0} 4.0 International License."

# Single sentences in common use.
NOTICES = [
    Template("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0. This project is released under the Apache License 2.0."),
    Template("MIT", "mit", "Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of the MIT license."),
    Template("BSD-2-Clause", "bsd 2", "Released under the BSD 2-Clause License. Licensed under the Simplified BSD 2-Clause License."),
    Template("BSD-3-Clause", "bsd 3", "Released under the BSD 3-Clause License. Licensed under the New BSD 3-Clause License."),
    Template("GPL-2.0", "general public 2", "This work is licensed under the GNU General Public License, version 2. Released under the terms of the GNU General Public License v2."),
    Template("GPL-3.0", "general public 3", "This work is licensed under the GNU General Public License, version 3. Released under the terms of the GNU General Public License v3."),
    Template("LGPL-2.1", "lesser general public 2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    Template("LGPL-3.0", "lesser general public 3", "This library is licensed under the GNU Lesser General Public License, version 3."),
    Template("AGPL-3.0", "affero general public 3", "This program is licensed under the GNU Affero General Public License, version 3."),
    Template("MPL-2.0", "mozilla public 2.0", "Licensed under the Mozilla Public License 2.0. Released under the Mozilla Public License, version 2.0."),
    *(Template(f"CC-{short}-4.0", f"{short.replace('-', ' ').lower()} 4.0", f"Licensed under CC {short} 4.0. This work is licensed under the CC {short} 4.0 license.") for short in ("BY", "BY-SA", "BY-NC", "BY-ND")),
    Template("CC-BY-4.0", "creative attribution 4.0", _CC.format("Attribution")),
    Template("CC-BY-SA-4.0", "creative sharealike 4.0", _CC.format("Attribution-ShareAlike")),
    Template("CC-BY-NC-4.0", "creative noncommercial 4.0", _CC.format("Attribution-NonCommercial")),
    Template("CC-BY-ND-4.0", "creative noderivatives 4.0", _CC.format("Attribution-NoDerivatives")),
]
# File headers often hold no more than a tag with the SPDX identifier.
NOTICES += [
    Template(name, name.replace("-", " ").lower(), f"SPDX-License-Identifier: {name}")
    for name in dict.fromkeys(t.license for t in PASSAGES + NOTICES)
]

# Words that tell licenses apart, or turn a notice into its opposite. One that only the block has speaks against a template.
TELLING = set(
    "apache mit isc bsd gnu lesser affero gpl lgpl agpl mozilla mpl cc creative sa nc nd sharealike noncommercial noderivatives "
    "advertising not never 1 1.1 2 2.1 3 4".split()
)
