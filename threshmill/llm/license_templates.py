"""Templates for standard license notices and short-form license references."""

_GNU_NOTICE = (
    "free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# (license, template text) pairs. Licenses use their SPDX identifier where one exists.
TEMPLATES = (
    ("MIT", "the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD 3-Clause"),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("All-Rights-Reserved", "All rights reserved."),
    *((spdx, f"{name}, version {version}") for spdx, name, version in _GNU_LICENSES),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=v))
        for spdx, name, v in _GNU_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0")
        for terms, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS_LICENSES
    ),
)
