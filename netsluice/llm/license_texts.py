"""Templates for common licenses: short notices generated from license names, plus standard headers and grants."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. A text must contain all of the `decisive` phrases to match."""

    license: str
    text: str
    decisive: tuple[str, ...]


# Maps each SPDX identifier to the license names used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
}

_NOTICE_PREFIXES = (
    "Licensed under the",
    "Released under the",
    "Distributed under the terms of the",
)

# Standard headers and grants, as published by the license stewards.
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_header(spdx_id: str) -> LicenseTemplate:
    name, version = _LICENSE_NAMES[spdx_id][0].split(", version ")
    return LicenseTemplate(
        spdx_id,
        _GNU.format(name=name, version=version),
        (name, f"version {version} of"),
    )


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}", (name,))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in (
            prefix.removesuffix(" the") if name.startswith("CC") else prefix
            for prefix in _NOTICE_PREFIXES
        )
    ),
    *(
        LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", (f"Identifier: {spdx_id}",)
        )
        for spdx_id in _LICENSE_NAMES
    ),
    *(_gnu_header(spdx_id) for spdx_id in _LICENSE_NAMES if "GPL" in spdx_id),
    LicenseTemplate("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
    LicenseTemplate("BSD-2-Clause", _BSD, ("are permitted",)),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        ("are permitted", "endorse or promote"),
    ),
    LicenseTemplate(
        "ISC", _ISC, ("for any purpose with or without fee is hereby granted",)
    ),
    LicenseTemplate(
        "MIT", _MIT, ("Permission is hereby granted", "without restriction")
    ),
    LicenseTemplate("MPL-2.0", _MPL, ("Mozilla Public License, v. 2.0",)),
    LicenseTemplate("Unlicense", _UNLICENSE, ("into the public domain",)),
    LicenseTemplate(
        "LicenseRef-Proprietary", "All rights reserved", ("All rights reserved",)
    ),
)
