"""Notices by which texts state their license, with SPDX identifiers.

Matching ignores case and punctuation and needs five words, so short names are
listed with the words that lead to them ("licensed under the MIT License"), and
longer ones without, as they then fit any lead. The full texts lie in
`license_texts`, named by identifier.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

SENTENCES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "https://opensource.org/licenses/MIT"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
)

LEADS = ("licensed under", "released under", "distributed under", "available under", "published under", "provided under", "terms of")
NAMES = {
    "MIT": ("MIT License", "MIT open source license", "Expat License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"),
    "BSL-1.0": ("Boost Software License 1.0",),
    "Unlicense": ("Unlicense License",),
}

#: Identifier, full names, short name and version of the GNU licenses.
GNU = (
    ("GPL-1.0", ("General",), "GPL", "1"),
    ("GPL-2.0", ("General",), "GPL", "2"),
    ("GPL-3.0", ("General",), "GPL", "3"),
    ("LGPL-2.0", ("Library General", "Lesser General"), "LGPL", "2"),
    ("LGPL-2.1", ("Lesser General",), "LGPL", "2.1"),
    ("LGPL-3.0", ("Lesser General",), "LGPL", "3"),
    ("AGPL-3.0", ("Affero General",), "AGPL", "3"),
)

CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
ELEMENTS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "No Derivatives", "NoDerivs"),
}


def _named() -> list[tuple[str, str]]:
    return [(license, f"{lead} the {name}") for license, names in NAMES.items() for name in names for lead in LEADS]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for license, names, short, version in GNU:
        only, later = f"{license}-only", f"{license}-or-later"
        dotted = version if "." in version else f"{version}.0"
        for name in names:
            full = f"GNU {name} Public License"
            published = f"under the terms of the {full} as published by the Free Software Foundation"
            any_later = f"either version {version} of the License, or (at your option) any later version"
            found += [
                (only, f"{published}, version {version} of the License"),
                (only, f"{published}; version {version}"),
                (only, f"under the terms of the {full} version {version} as published by the Free Software Foundation"),
                (later, f"is free software: you can redistribute it and/or modify it {published}, {any_later}"),
                (later, f"{published}, either version {version}, or (at your option) any later version"),
            ]
            for stated in (f"{full} version {version}", f"{full} v{version}", f"{full} v{dotted}", f"{full} {dotted}"):
                found += [(only, f"the {stated}"), (later, f"the {stated} or later"), (later, f"the {stated} or any later version")]
        for stated, lead in product((f"{short}v{version}", f"GNU {short}v{version}", f"{short} version {version}"), LEADS):
            found += [(only, f"{lead} the {stated} license"), (only, f"{lead} the {stated}"), (later, f"{lead} the {stated} or later")]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for terms, version in product(CREATIVE_COMMONS, ("2.0", "2.5", "3.0", "4.0")):
        license = f"CC-{terms}-{version}"
        found += [(license, f"under CC {terms} {version}"), (license, f"creativecommons.org/licenses/{terms}/{version}")]
        for name in map("-".join, product(*[ELEMENTS[term] for term in terms.split("-")])):
            found += [(license, f"Creative Commons {name} {version}"), (license, f"Creative Commons {name} License {version}")]
    return found


def _texts() -> list[tuple[str, str]]:
    texts = [file for file in files("moodflow.llm").joinpath("license_texts").iterdir() if file.name.endswith(".txt")]
    return sorted((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in texts)


def all_notices() -> list[tuple[str, str]]:
    """Pairs of license and notice: sentences, headers and full texts."""
    return [*SENTENCES, *_named(), *_gnu(), *_creative_commons(), *_texts()]
