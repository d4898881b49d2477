"""Reference sentences used to train the license scanner and to confirm its findings."""

# Standard license notices and common ways to refer to each license, keyed by license family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        "Released under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
    ),
    "Public domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "Released under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "Proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Sentences that share vocabulary with license notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car under the terms of the agreement",
    "The pub is licensed under the local rules to sell drinks to the general public",
    "She studied at MIT and later worked on the Apache web server",
    "Version 2.0 of this program was released in March and version 3 is under review",
    "All seats are reserved and all rights of way stay open to the public",
    "Permission is granted to leave early, provided that the work is done",
    "The gnu is a large antelope that lives in the lesser known parts of the reserve",
    "This file is part of the source code and you can modify it with any editor",
    "Entry is free of charge to any person with a library card",
    "The House of Commons published a creative international report by the foundation",
    "The Mozilla browser is free software and a copy is available in the public library",
    "Put the author on cc and name the source, as the work is subject to attribution",
    "The prisoner was released under the following conditions",
    "This domain is dedicated to the documentation of binary file forms",
)
