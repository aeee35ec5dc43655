"""Notice templates for common licenses, as (SPDX identifier, text) pairs."""

# License names as they appear in documents. Each is short enough not to match another version or variant.
_NAMES = (
    ("AGPL-3.0", "Affero General Public License, version 3"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("CC0-1.0", "CC0 1.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("ISC", "the ISC License"),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)

# Distinctive excerpts from the license texts.
_GRANTS = (
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

_CREATIVE_COMMONS = tuple(
    (f"CC-{terms}-{version}", f"CC {terms} {version}")
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
)

_TAGS = tuple(
    (name, f"License-Identifier: {name}")
    for name in sorted(
        {name for name, _ in _NAMES + _GRANTS if not name.startswith("LicenseRef")}
    )
)

NOTICES = _NAMES + _GRANTS + _CREATIVE_COMMONS + _TAGS
