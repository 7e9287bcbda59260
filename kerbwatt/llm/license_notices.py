"""Training data for the license classifier."""

# Standard notice templates for each license family.
NOTICES = {
    "AGPL": (
        "GNU Affero General Public License",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Licensed under the AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with it.",
        "Licensed to the Apache Software Foundation under one or more contributor license agreements.",
        "Released under the Apache License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Distributed under the terms of the Creative Commons Attribution License.",
        "Licensed under CC BY 4.0.",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "GPL": (
        "GNU General Public License",
        "This work is licensed under the GNU General Public License, version 2 or version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GPL.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "The MIT License",
        "Licensed under the MIT License.",
        "This software is released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Synthetic sentences that share vocabulary with the notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a valid license to drive on public roads.",
    "The restaurant is licensed under the local alcohol law.",
    "The general public may use the library free of charge.",
    "The prisoner was released under the terms of the treaty.",
    "All seats are reserved, and human rights are on the agenda.",
    "The team at MIT released version 2.0 of this software.",
    "The Apache server runs on GNU systems and serves Mozilla browsers.",
    "This work is a creative study of the commons.",
    "This file is licensed under the terms in the attached license.",
    "Licensed under the Example Community License, version 1.",
)
