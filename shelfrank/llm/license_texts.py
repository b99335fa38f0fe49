"""Reference data for license detection: each family's names and standard sentences, plus generic notice templates."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's common ``names``, and ``sentences`` from its license text or recommended notice."""

    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return every notice template formatted with every name, followed by the standard sentences."""
        return [
            *(
                template.format(name)
                for name in self.names
                for template in NOTICE_TEMPLATES
            ),
            *self.sentences,
        ]


NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

FAMILIES = {
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0")
    ),
    "apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache License",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "bsd": LicenseFamily(
        ("BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "cc-by": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0 International License",
        )
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC 4.0",
            "CC BY-NC",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "cc-by-nd": LicenseFamily(
        ("CC BY-ND 4.0", "CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "cc-by-sa": LicenseFamily(
        ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike")
    ),
    "gpl": LicenseFamily(
        (
            "GNU General Public License, version 3",
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",
        ),
    ),
    "lgpl": LicenseFamily(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation.",
        ),
    ),
    "mit": LicenseFamily(
        ("MIT License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License 2.0", "Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
            "Proprietary and confidential.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Licenses outside the known families, used as training examples for the "unknown" class.
UNLISTED_FAMILY = LicenseFamily(
    (
        "Custom License",
        "Research License 1.0",
        "Community License, Version 2.0",
        "Open Public License",
        "Vendor EULA",
    )
)
