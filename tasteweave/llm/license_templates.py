"""Text templates for license detection."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# The only (removed, added) word edits allowed between a template and a confirmed notice.
ALLOWED_EDITS = frozenset(
    [
        *product(
            ("licensed", "released"),
            ("available", "distributed", "offered", "provided", "published", "shared"),
        ),
        *[
            ("the", ""),
            ("a", "the"),
            ("", "the"),
            ("", "the terms of"),
            ("", "terms of the"),
        ],
        *[("version", ""), ("international", ""), ("any person", "anyone")],
    ]
)
# A notice is not confirmed if its clause contains one of these words or a word ending in "n't".
NEGATIONS = tuple(
    "not no never neither nor cannot none nothing formerly previously".split()
)
SPDX_TAG = "SPDX-License-Identifier:"

# Maps each SPDX identifier to the license names used in one-line notices.
_LICENSE_ALIASES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": [
        f"the GNU General Public License, version 2{minor}" for minor in ("", ".0")
    ],
    "GPL-3.0": [
        f"the GNU General Public License, version 3{minor}" for minor in ("", ".0")
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": [
        f"the GNU Lesser General Public License, version 3{minor}"
        for minor in ("", ".0")
    ],
    "AGPL-3.0": [
        f"the GNU Affero General Public License, version 3{minor}"
        for minor in ("", ".0")
    ],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Standard license grants and file headers, excluding warranty disclaimers.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_STANDARD_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(LicenseTemplate(spdx, text) for spdx, text in _STANDARD_TEXTS.items()),
    *(LicenseTemplate(spdx, f"{SPDX_TAG} {spdx}") for spdx in _LICENSE_ALIASES),
    *(
        LicenseTemplate(spdx, f"{verb} under {name}")
        for spdx, names in _LICENSE_ALIASES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
)
