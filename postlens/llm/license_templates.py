"""Default licence names and standard notices matched by the licence scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Template text for the licence ``label``. Square brackets mark required key phrases."""

    label: str
    text: str


BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenseTemplate("boost-1.0", "[Boost Software License, Version 1.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are "
        "permitted provided that] the following conditions are met",
    ),
    LicenseTemplate("cc-by", "[Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2.0", "GNU [General Public License, version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "You can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation; [either version 2] of the License",
    ),
    LicenseTemplate("gpl-3.0", "GNU [General Public License, version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "You can redistribute it and/or modify it under the terms of the [GNU General Public "
        "License] as published by the Free Software Foundation, [either version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose with "
        "or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), [to deal in the Software '
        "without restriction]",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
