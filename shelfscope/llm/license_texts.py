"""Wording of common licences and licence notices, by SPDX identifier where there is one."""

BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_ADVERTISING = (
    " 3. [[All advertising materials]] mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote products]] "
    "derived from this software without specific prior written permission."
)

#: (identifier, wording): the public texts of short licences, and the notices that files carry for long ones.
#: Words in double square brackets tell a licence from its variants: without them, as they stand, it is not named.
TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-3-Clause", BSD_CLAUSES + BSD_NAMES),
    ("BSD-4-Clause", BSD_CLAUSES + BSD_ADVERTISING + BSD_NAMES),
    (
        "Apache-2.0",
        'Licensed under the [[Apache]] License, Version [[2.0]] (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License]], v. [[2.0]]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the [[Mozilla Public License]] Version [[1.1]] (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so",
    ),
    ("BSL-1.0", "Distributed under the [[Boost Software License]], Version 1.0."),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
        "purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following "
        "restrictions",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has [[waived all copyright]] and related or neighboring rights to this work.",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the [[Eclipse Public License v1.0]] which "
        "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the [[Eclipse Public License]] [[2.0]] which "
        "is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "[[THE SOFTWARE IS PROVIDED]]",
    ),
    ("WTFPL", "[[DO WHAT THE FUCK YOU WANT TO]] PUBLIC LICENSE"),
    ("all-rights-reserved", "All rights reserved."),
]

#: (identifier without its ending, name, version) of the GNU licences.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
GNU_NOTICES = [
    notice
    for start, name, version in GNU
    for notice in (
        (
            f"{start}-or-later",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the [[{name}]] as published by "
            f"the Free Software Foundation, either [[version {version} of]] the License, or (at your option) [[any later version]].",
        ),
        (
            f"{start}-only",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the [[{name}]] as published by "
            f"the Free Software Foundation; [[version {version} of]] the License.",
        ),
        (
            f"{start}-only",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the [[{name} version {version} as]] "
            "published by the Free Software Foundation.",
        ),
        (f"{start}-only", f"This work is licensed under the [[{name}]], [[version {version}]]."),
        (f"{start}-or-later", f"This work is licensed under the [[{name}]], [[version {version} or]] any [[later]]."),
    )
]

#: (identifier, name) as short notices give it.
NAMES = [
    ("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("CC0-1.0", "CC0 1.0"),
]
CREATIVE_COMMONS = [
    (f"CC-{kind}-{version}", kind, version) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")
]
SHORT_NOTICES = [
    *((key, f"{verb} under the [[{name}]]" + ("" if "License" in name else " License")) for key, name in NAMES for verb in ("Licensed", "Released")),
    *((key, f"Licensed under [[CC {kind} {version}]].") for key, kind, version in CREATIVE_COMMONS),
]

TEMPLATES = TEXTS + GNU_NOTICES + SHORT_NOTICES
#: Tags name the licence by its identifier.
TEMPLATES += [(key, f"[[SPDX-License-Identifier: {key}]]") for key in sorted({key for key, _ in TEMPLATES} - {"all-rights-reserved"})]
