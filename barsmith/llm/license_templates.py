"""Wording of commonly used public licences, by SPDX identifier.

Each licence has its text (in the folder ``license_texts``), its standard
notices, and short references such as "licensed under the" with its names.
Covered are AGPL-3.0, Apache-2.0, BSD-2-Clause, BSD-3-Clause, BSL-1.0, CC0-1.0,
CC-BY-4.0, CC-BY-NC-4.0, CC-BY-SA-4.0, GPL-1.0, GPL-2.0, GPL-3.0, ISC, LGPL-2.0,
LGPL-2.1, LGPL-3.0, MIT, MPL-2.0, Unlicense and Zlib; AGPL-3.0, CC-BY-4.0,
CC-BY-NC-4.0 and EPL-2.0 by their notices and names, without their texts.
References of fewer than five words, such as "MIT licensed", are not covered.
"""

from __future__ import annotations

import re
from importlib.resources import files

#: A text is divided into passages of so many words, so an excerpt of twice as many holds one.
PASSAGE_WORDS = 40
#: Fewer words are too few to compare.
LEAST_WORDS = 5

_STEMS = [f"{verb} under {the}" for verb in ("licensed", "released", "distributed", "published", "available", "provided") for the in ("", "the ", "a ")]
_STEMS += ["under the terms of the ", "under the terms and conditions of the ", "subject to the terms of the "]
_GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
_CREATIVE = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike"}


def _gnu_names(short: str, version: str) -> list[str]:
    names = [_GNU[short], "Library General Public License"] if (short, version) == ("LGPL", "2") else [_GNU[short]]
    forms = [f"{name} {mark}{version}" for name in [*(f"GNU {n}" for n in names), f"GNU {short}", short] for mark in ("version ", "v", "")]
    return [*forms, *(f"version {version} of the GNU {n}" for n in names), f"{short}v{version}"]


def _gnu_notice(subject: str, name: str, version: str) -> str:
    return (f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License - v 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
} | {f"CC-{k}-4.0": [f"CC {k} 4.0", f"Creative Commons {v} 4.0", f"Creative Commons {v} International 4.0"] for k, v in _CREATIVE.items()} | {
    f"{short}-{version if '.' in version else version + '.0'}": _gnu_names(short, version)
    for short, version in (("GPL", "1"), ("GPL", "2"), ("GPL", "3"), ("LGPL", "2"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))}

_NOTICES = {
    "AGPL-3.0": [_gnu_notice("program", _GNU["AGPL"], "3")],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-1.0": [_gnu_notice("program", _GNU["GPL"], "1")],
    "GPL-2.0": [
        _gnu_notice("program", _GNU["GPL"], "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
    "GPL-3.0": [_gnu_notice("program", _GNU["GPL"], "3")],
    "LGPL-2.0": [_gnu_notice("library", name, "2") for name in (_GNU["LGPL"], "Library General Public License")],
    "LGPL-2.1": [_gnu_notice("library", _GNU["LGPL"], "2.1")],
    "LGPL-3.0": [_gnu_notice("library", _GNU["LGPL"], "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}


def license_text(name: str) -> str:
    """The text of a licence; empty for one without."""
    file = files("barsmith.llm").joinpath("license_texts", f"{name}.txt")
    return file.read_text("utf-8") if file.is_file() else ""


def _passages(text: str) -> list[str]:
    """Passages that overlap, so that every 5 neighbouring words lie in one of them."""
    words, step = text.split(), PASSAGE_WORDS - LEAST_WORDS + 1
    begins = [*range(0, len(words) - PASSAGE_WORDS, step), max(0, len(words) - PASSAGE_WORDS)] if words else []
    return [" ".join(words[i:i + PASSAGE_WORDS]) for i in begins]


def _templates(name: str) -> tuple[str, ...]:
    references = [stem + n for n in _NAMES[name] for stem in _STEMS] + [f"SPDX-License-Identifier: {name}"]
    long_enough = [r for r in references if len(re.findall(r"[^\W_]+", r)) >= LEAST_WORDS]
    return (*_NOTICES.get(name, []), *_passages(license_text(name)), *dict.fromkeys(long_enough))


TEMPLATES = {name: _templates(name) for name in sorted(_NAMES)}
