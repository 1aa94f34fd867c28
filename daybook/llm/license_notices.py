"""Phrases and notice templates matched by the licence scanner."""

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for standard short notices and key sentences from the public licence texts.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or"
        " by any means",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_GNU_GRANT = (
    "{name} as published by the Free Software Foundation, either version {version}"
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    f" the {_GNU_GRANT} of the License, or (at your option) any later version. This program is"
    " distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
    " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for"
    " more details. You should have received a copy of the {name} along with this program."
)

# The standard GNU headers, both in full and as the grant clause alone. They differ by only a word
# or two, so each template lists required phrases that a match must contain in full.
HEADERS = tuple(
    (label, text.format(name=name, version=version), name, f"either version {version}")
    for label, name, version in (
        ("agpl", "GNU Affero General Public License", 3),
        ("gpl-2.0", "GNU General Public License", 2),
        ("gpl-3.0", "GNU General Public License", 3),
    )
    for text in (_GNU_GRANT, _GNU_HEADER)
)
