"""Templates for the standard headers and short notices of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text for a `license`. A match requires all `key_words` to align with it."""

    license: str
    text: str
    key_words: str


# Every template contains at least one of these word prefixes. They prefilter blocks to compress.
LICENSE_CUES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may "
    "be used to endorse or promote products derived from this software without specific prior "
    "written permission."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at"
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
    "copy of the MPL was not distributed with this file, You can obtain one at"
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to "
    "copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
    "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
)
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "Public License as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Tuples of (SPDX id, name used in one-line notices, required keywords from that name).
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2-Clause"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3-Clause"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2.0"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (
            license,
            f"the GNU {name} Public License, version {version}",
            f"GNU {name} {version}",
        )
        for license, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"{terms} 4.0")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"a Creative Commons {name} 4.0 International License",
            f"{name} 4.0",
        )
        for terms, name in _CREATIVE_COMMONS.items()
    ),
]

TEMPLATES = (
    LicenseTemplate("MIT", _MIT, "granted"),
    LicenseTemplate("ISC", _ISC, "granted appear"),
    LicenseTemplate("BSD-2-Clause", _BSD_2, "retain reproduce"),
    LicenseTemplate("BSD-3-Clause", _BSD_3, "retain reproduce endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0"),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla 2.0"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    *(
        LicenseTemplate(
            license,
            _GNU_NOTICE.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for license, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(license, f"{verb} under {name}.", keywords)
        for license, name, keywords in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
        if "License" in verb + name
    ),
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}", license)
        for license in dict.fromkeys(license for license, _, _ in _LICENSE_NAMES)
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
)
