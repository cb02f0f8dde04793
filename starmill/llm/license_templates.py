"""Text templates for license detection: license names, titles and distinctive phrases."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

Template = tuple[str, str]

# Not a license: marks a notice that no license is granted.
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Common license notices, keyed by SPDX identifier, or by family when the wording does not identify the variant.
_NOTICES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License, Version 2.0; you may not use this file except in compliance. You may obtain a copy at",
    ],
    "BSD": [
        "BSD License",
        "BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": [
        "CC0 1.0",
        "CC0 1.0 Universal",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0"],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute for any purpose with or without fee",
    ],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "MIT": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy ... to deal without restriction "
        "... use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ],
    "MPL-1.1": ["MPL-1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "MPL-2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the Mozilla Public License, v. 2.0",
    ],
    "PSF-2.0": ["PSF-2.0", "Python Software Foundation License Version 2"],
    "Unlicense": [
        "The Unlicense",
        "free and unencumbered software released into the public domain",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved"],
}

# Maps each GNU license family to its full name and its versions, with the date in each version's title.
_GNU = {
    "GPL": ("GNU General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    "LGPL": (
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3.0": "29 June 2007"},
    ),
    "AGPL": ("GNU Affero General Public License", {"3.0": "19 November 2007"}),
    "GFDL": (
        "GNU Free Documentation License",
        {"1.2": "November 2002", "1.3": "3 November 2008"},
    ),
}

# Creative Commons license conditions, their valid combinations, and the current versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def builtin_templates() -> list[Template]:
    """Return short templates for common licenses. Combine with :func:`read_templates` to match full license texts."""
    notices = (
        (license_id, text) for license_id, texts in _NOTICES.items() for text in texts
    )
    return [*notices, *_gnu_templates(), *_creative_commons_templates()]


def read_templates(directory: str) -> list[Template]:
    """Load one template per ``<license>.txt`` file in a local directory, such as the SPDX license list texts."""
    return [
        (file.stem, file.read_text(encoding="utf-8"))
        for file in sorted(Path(directory).glob("*.txt"))
    ]


def _gnu_templates() -> Iterator[Template]:
    for family, (title, versions) in _GNU.items():
        yield from ((family, text) for text in (family, title))
        for version, date in versions.items():
            notice = (
                f"free software: you can redistribute it and/or modify it under the {title} as published by the "
                f"Free Software Foundation, either version {version}, or (at your option) any later version"
            )
            for text in (
                f"{family} {version}",
                f"{title} {version}",
                f"{title} {version}, {date}",
                notice,
            ):
                yield f"{family}-{version}", text


def _creative_commons_templates() -> Iterator[Template]:
    for combination in _CC_COMBINATIONS:
        conditions = "-".join(_CC_CONDITIONS[code] for code in combination.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            license_id = f"CC-{combination}-{version}"
            yield from (
                (license_id, text)
                for text in (
                    license_id,
                    f"Creative Commons {conditions} {version} {jurisdiction}",
                )
            )
