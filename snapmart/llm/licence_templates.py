"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

from __future__ import annotations

_BSD_CONDITIONS_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT_TEXT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License"""

# Identifier, name and version of the GNU licences.
_GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Abbreviation and name of the Creative Commons licences.
_CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (_MIT_TEXT, "under the MIT License"),
    "ISC": (_ISC_TEXT, "under the ISC License"),
    "Apache-2.0": (_APACHE_NOTICE, "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": (_BSD_CONDITIONS_TEXT, "BSD 2-Clause License"),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS_TEXT} {_BSD_ENDORSEMENT_TEXT}",
        "BSD 3-Clause License",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        identifier: (
            _GNU_NOTICE.format(name=name, version=version),
            f"{name}, version {version}",
        )
        for identifier, name, version in _GNU_LICENCES
    },
    **{
        f"CC-{abbreviation}-{version}": (
            f"CC {abbreviation} {version}",
            f"Creative Commons {name} {version}",
        )
        for abbreviation, name in _CREATIVE_COMMONS_LICENCES
        for version in ("3.0", "4.0")
    },
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
