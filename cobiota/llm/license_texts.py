"""Text templates for common licenses, keyed by SPDX identifier: standard notices and one-line grants."""

from __future__ import annotations

# Common names for each license.
NAMES = {
    "MIT": ("the MIT License",),
    "MIT-0": ("the MIT-0 License", "the MIT No Attribution License"),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# The grant paragraph of each license's standard notice.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

SPDX_TAG = "SPDX-License-Identifier"

TEMPLATES: tuple[tuple[str, str], ...] = (
    *NOTICES.items(),
    *((spdx, f"under {name}") for spdx, names in NAMES.items() for name in names),
    *(
        (spdx, f"under the terms of {name}")
        for spdx, names in NAMES.items()
        for name in names
    ),
    *((spdx, f"{SPDX_TAG}: {spdx}") for spdx in NAMES),
)

# Prefilter: every template contains one of these keywords, so only the surrounding text needs full matching.
CUES = r"licen[cs]|copyright|permission|redistribut|rights\W+reserved|public\W+domain|cc\W+by|cc0\W"

# Words that change which license is meant, or whether it is granted at all.
DECISIVE_WORDS = frozenset(
    "no not never lesser affero nc nd sa noncommercial noderivatives sharealike".split()
)

# Matches a negated grant ending just before "under": a negation, then up to five words that do not cancel it.
DENIAL = (
    r"(?:\b(?:not|never|nor|neither|cannot|no\s+longer)|n['’]t)"
    r"(?:[\s*#/]+(?!(?:and|but|except|only|unless)\b)\w+){0,5}[\s*#/]+\Z"
)

# Phrases that restrict a grant to certain uses when they appear in the same sentence.
_PURPOSES = r"(?:academic|educational|evaluation|internal|personal|private|research)"
RESTRICTION = (
    r"\bnon\W*(?:commercial|profit)|\b(?:not?|except)\W+(?:for\W+)?commercial"
    rf"|\b{_PURPOSES}\W+(?:uses?|purposes?)\W+only|\b(?:only|solely)\W+for\W+{_PURPOSES}"
)
