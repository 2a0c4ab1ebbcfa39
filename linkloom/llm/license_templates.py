"""Default license texts and notices used by the license scanner."""

from dataclasses import dataclass
from importlib.resources import files
from itertools import product

# Spellings of the Creative Commons conditions, and the valid combinations and versions.
CC_CONDITIONS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
CC_KINDS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# License names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "the GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL v3",
        "AGPL-3.0",
    ],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "GPLv2",
        "GPL v2",
        "GPL-2.0",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "GPLv3",
        "GPL v3",
        "GPL-3.0",
    ],
    "ISC": ["the ISC License", "ISC"],
    "LGPL-2.1": [
        "the GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
        "LGPL v2.1",
        "LGPL-2.1",
    ],
    "LGPL-3.0": [
        "the GNU Lesser General Public License, version 3",
        "LGPLv3",
        "LGPL v3",
        "LGPL-3.0",
    ],
    "MIT": ["the MIT License", "MIT"],
    "MIT-0": ["the MIT No Attribution License", "the MIT-0 License", "MIT-0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
} | {
    f"CC-{kind}-{version}": [
        f"CC {kind} {version}",
        *(
            f"a Creative Commons {'-'.join(spelling)} {version} License"
            for spelling in product(
                *(CC_CONDITIONS[condition] for condition in kind.split("-"))
            )
        ),
    ]
    for kind, version in product(CC_KINDS, CC_VERSIONS)
}

# Words that a notice may omit from a license name.
OPTIONAL_WORDS = {"a", "the", "gnu", "license", "version"}

# Words that negate a notice or change which license it refers to.
QUALIFIERS = """affero alike commercial derivative lesser library nc nd never no noderivatives noderivs non
    noncommercial not sa sharealike"""

# Words that distinguish a bundled license text from similar ones, keyed by file stem.
DISTINGUISHING_WORDS = {
    "AGPL-3.0": "Affero 3",
    "GPL-2.0": "2",
    "GPL-2.0.full": "2",
    "GPL-3.0": "3",
    # The AGPL contains nearly all of this text, except for the preamble's wording on patents.
    "GPL-3.0.full": "3 threatened",
    "LGPL-2.1": "Lesser 2.1",
    "LGPL-2.1.full": "Lesser 2.1",
    "LGPL-3.0": "Lesser 3",
    "LGPL-3.0.full": "Lesser 3",
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class Template:
    """A license text, notice or name to match against.

    Attributes:
        license: The identifier reported for a match.
        text: The text to align.
        required: Words that must be aligned in a match, regardless of its coverage.
        vetoes: Words that reject a match if they occur more often in it, including adjacent qualifiers, than in ``text``.
        is_name: Whether to match only as a whole operand of a field such as ``SPDX-License-Identifier:``.
    """

    license: str
    text: str
    required: str = ""
    vetoes: str = ""
    is_name: bool = False


def standard_templates() -> list[Template]:
    """Return the full texts, file headers, one-line notices and names of common licenses, plus "All rights reserved".

    AGPL-3.0 and the CC-BY licenses have no bundled full text and are detected only by a header, notice or tag.
    If a license has its own header or opening template, its full text is stored alongside it as ``<id>.full.txt``.
    """
    templates = [
        Template(ALL_RIGHTS_RESERVED, "All rights reserved.", "all rights reserved")
    ]
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    ):
        stem = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        templates.append(
            Template(
                stem.removesuffix(".full"), text, DISTINGUISHING_WORDS.get(stem, "")
            )
        )
    for license_id, names in LICENSE_NAMES.items():
        for name in names:
            required_words = " ".join(
                word
                for word in name.split()
                if word.lower().strip(",") not in OPTIONAL_WORDS
            )
            notices = (f"{verb} under {name}" for verb in ("Licensed", "Released"))
            templates += [
                Template(license_id, notice, required_words, QUALIFIERS)
                for notice in notices
            ]
            templates.append(Template(license_id, name, required_words, is_name=True))
    return templates
