"""Templates for common license notices, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. Matching ignores case and punctuation."""

    license: str
    text: str


def _versioned_names(name: str, version: str) -> list[str]:
    """Return the common variants of a license name with its version."""
    versions = dict.fromkeys([version, version.removesuffix(".0")])
    return [
        f"{name} {prefix}{number}"
        for number in versions
        for prefix in ("version ", "v", "")
    ]


# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": [*_versioned_names("Apache License", "2.0"), "Apache 2.0 License"],
    "MPL-2.0": _versioned_names("Mozilla Public License", "2.0"),
    "GPL-2.0": _versioned_names("GNU General Public License", "2.0"),
    "GPL-3.0": _versioned_names("GNU General Public License", "3.0"),
    "LGPL-2.1": _versioned_names("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _versioned_names("GNU Lesser General Public License", "3.0"),
    "AGPL-3.0": _versioned_names("GNU Affero General Public License", "3.0"),
    "CC0-1.0": ["CC0 1.0"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        ]
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

# Published text for short licenses, and standard headers for long ones.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", "2"),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1-or-later": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(spdx_id, f"under {name}")
        for spdx_id, names in _NAMES.items()
        for name in names
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict.fromkeys([*_NAMES, *_TEXTS])
    ),
    *(Template(spdx_id, text) for spdx_id, text in _TEXTS.items()),
)

# Prefilter: every template contains one of these phrases, so texts without a match can be skipped.
CUE_PATTERN = (
    r"licen[sc]|rights\W+reserved|creative\W+commons|\bcc\W+by\b|\bcc0\b|public\W+domain"
    r"|hereby\W+granted|permission\W+notice|redistribut"
)

# Stop words are optional in notices; negations invalidate the notice that follows them.
STOP_WORDS = frozenset({"a", "an", "the", "terms", "of"})
NEGATIONS = frozenset({"not", "never"})
# Word deletions (-) or insertions (+) that indicate a different license, even if the rest matches.
SIGNIFICANT_DIFF_PATTERN = (
    r"[-+](no|not|non|never|only|noncommercial|commercial|lesser|affero|later)|-.*\d.*"
)
