"""Notice templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice with key phrases marked in square brackets. A match must contain every key phrase."""

    label: str
    notice: str


# Standard notices and opening sentences of widely used licences, grouped by family.
COMMON_LICENCES = (
    LicenceTemplate("mit", "Released under the [MIT License]"),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    LicenceTemplate("apache-2", "Licensed under the [Apache License], Version [2.0]"),
    LicenceTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenceTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenceTemplate("mpl-2", "[SPDX-License-Identifier: MPL-2.0]"),
    LicenceTemplate(
        "gpl-2", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenceTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenceTemplate("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenceTemplate(
        "gpl-3", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenceTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenceTemplate("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenceTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenceTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenceTemplate("cc-by", "Licensed under [CC BY 4.0]"),
    LicenceTemplate(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    LicenceTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    LicenceTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenceTemplate(
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
    ),
    LicenceTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenceTemplate("cc0", "[CC0 1.0] Universal"),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
)
