"""Common wordings of license notices, by SPDX identifier."""

from __future__ import annotations

from itertools import product

_LEADS = ("", "licensed ", "released ", "distributed ", "available ", "this work is licensed ")
_TAGS = ("SPDX-License-Identifier:", "or", "and")
_UNDER = ("under ", "under the ", "under the terms of the ")

# What sentences call a license.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
for _license, _name, _versions in (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
):
    for _version in _versions:
        NAMES[f"{_license}-{_version}"] = [
            f"{_name}{_before}{_number}"
            for _before, _number in product((", version ", " v", " v. ", " "), {_version, _version.removesuffix(".0")})
        ]
for _terms, _version in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("3.0", "4.0")):
    _words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    _name = "-".join(_words[_term] for _term in _terms.split("-"))
    NAMES[f"CC-{_terms}-{_version}"] = [
        f"CC {_terms} {_version}", f"CC-{_terms}-{_version}", f"Creative Commons {_name} {_version} International License",
        f"Creative Commons {_name} {_version} License",
    ]

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_2 = _BSD + (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_AS_IS = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction"
)

# Standard headers, and the grants and conditions of short licenses.
TEXTS = {
    "MIT": [
        _MIT,
        _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [_BSD],  # the conditions that tell the variants apart are missing or unusual
    "BSD-2-Clause": [_BSD_2 + _AS_IS],
    "BSD-3-Clause": [
        _BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission." + _AS_IS
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution"
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at"
    ],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0."],
}
for _license, _name, _version, _date in (
    ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
):
    _free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    _by = "Public License as published by the Free Software Foundation"
    TEXTS[_license] = [
        f"GNU {_name} Public License Version {_version}, {_date}",
        *(f"This {_thing} {_free} {_name} {_by}{_which}"
          for _thing in (("library", "program") if _license.startswith("L") else ("program",))
          for _which in (f"; either version {_version} of the License, or (at your option) any later version.",
                         f"; version {_version} of the License.", f", version {_version}.")),
    ]

NOTICES = {
    license_id: [
        *TEXTS.get(license_id, []),
        *(f"{lead}{under}{name}" for lead, under, name in product(_LEADS, _UNDER, NAMES.get(license_id, []))),
        *(f"{join}{name}" for join, name in product(("or ", "or the ", "and ", "and the "), NAMES.get(license_id, []))),
        *([] if license_id == "BSD" else [f"{tag} {license_id}" for tag in _TAGS]),
    ]
    for license_id in sorted({*NAMES, *TEXTS})
}
for _license in [_license for _license in NOTICES if "GPL-" in _license]:
    NOTICES[_license] += [f"{_tag} {_license}-{_which}" for _tag, _which in product(_TAGS, ("only", "or-later"))]
