"""Reference data for the licence scanner: public licence names, standard sentences and notice formats."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies one ``license`` in a ``family``: either a name or a sentence from the licence."""

    family: str
    license: str
    wording: str
    is_name: bool


# Each entry is a family, a licence and the names used for it in notices.
_NAMES = (
    (
        "apache",
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
        "Apache License",
    ),
    ("mit", "MIT", "MIT License", "MIT Licence", "MIT"),
    ("isc", "ISC", "ISC License", "ISC"),
    ("bsd", "BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD License", "New BSD License"),
    (
        "bsd",
        "BSD-2-Clause",
        "BSD 2-Clause",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    ("bsd", "BSD", "BSD License", "BSD-style license"),
    (
        "gpl",
        "GPL-3.0",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPL-3.0",
        "GPLv3",
    ),
    (
        "gpl",
        "GPL-2.0",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPL-2.0",
        "GPLv2",
    ),
    ("gpl", "GPL", "GNU General Public License", "GNU GPL"),
    (
        "lgpl",
        "LGPL-3.0",
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    ("lgpl", "LGPL-2.1", "GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    (
        "lgpl",
        "LGPL",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    (
        "agpl",
        "AGPL-3.0",
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    ("gfdl", "GFDL", "GNU Free Documentation License", "GFDL"),
    (
        "mpl",
        "MPL-2.0",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "MPL-2.0",
    ),
    ("mpl", "MPL", "Mozilla Public License"),
    ("epl", "EPL", "Eclipse Public License", "EPL-2.0", "EPL-1.0"),
    (
        "cc-by",
        "CC-BY",
        "Creative Commons Attribution",
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY",
    ),
    (
        "cc-by-sa",
        "CC-BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    (
        "cc-by-nd",
        "CC-BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    (
        "cc-by-nc",
        "CC-BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC",
    ),
    (
        "cc-by-nc",
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA",
    ),
    (
        "cc-by-nc",
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC-ND",
    ),
    ("public-domain", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero", "CC0"),
    ("public-domain", "Unlicense", "Unlicense"),
)

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)

# Each entry is a family, a licence and sentences from its text or standard notice.
_SENTENCES = (
    (
        "apache",
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    (
        "isc",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "bsd",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("gpl", "GPL-3.0", _GNU_GRANT.format("General", "3")),
    ("gpl", "GPL-2.0", _GNU_GRANT.format("General", "2")),
    ("lgpl", "LGPL-3.0", _GNU_GRANT.format("Lesser General", "3")),
    ("lgpl", "LGPL-2.1", _GNU_GRANT.format("Lesser General", "2.1")),
    ("agpl", "AGPL-3.0", _GNU_GRANT.format("Affero General", "3")),
    (
        "gfdl",
        "GFDL",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    (
        "mpl",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "public-domain",
        "public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
)

TEMPLATES = tuple(
    Template(family, license, wording, is_name)
    for entries, is_name in ((_NAMES, True), (_SENTENCES, False))
    for family, license, *wordings in entries
    for wording in wordings
)

# Format strings for licence notices. The placeholder takes a licence name.
NOTICES = (
    "Licensed under the {}",
    "Licensed under {}",
    "This work is licensed under a {} license",
    "This project is licensed under the terms of the {}",
    "Released under the {}",
    "Distributed under the {}, see the LICENSE file for details",
    "Text is available under the {}",
    "Use of this source code is governed by the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Published under a {} licence",
    "Copyright (c) 2019 the authors, who make this software available under {}",
)

# Sentences that only share vocabulary with notices, or that name a licence outside the known families.
HARD_NEGATIVES = (
    "You need a valid driver's license to rent a car",
    "The pub is licensed to sell alcohol under the local law",
    "She is a licensed nurse and studied at MIT",
    "Wir fahren mit dem Zug",
    "The Apache helicopter was shown to the general public",
    "The Apache web server was updated to version 2",
    "The gnu is an antelope of the open plains",
    "The general public has the right to know",
    "All seats are reserved, and all passengers have the same rights",
    "The film was released under a different title",
    "Version 3.0 was released by the team, and version 4.0 is available for free",
    "Please cc me, by Friday at the latest",
    "The House of Commons praised the creative industries",
    "The solar eclipse was open to the public",
    "Mozilla released a new version of its browser",
    "We registered a domain for the public library",
    "Permission was granted to copy the documentation",
    "The software is distributed over several machines, free of charge",
    "This work is licensed under the terms of a separate agreement",
    "Licensed under the Open Government Licence, version 3.0",
    "Released under the Boost Software License, Version 1.0",
    "License: see the end user agreement",
)
