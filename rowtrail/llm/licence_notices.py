"""Names and standard notice sentences of public licences, plus hard negatives that resemble them."""

NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPL v3",
        "AGPLv3 license",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "BSD": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL-1.3"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPL v2",
        "GPL v3",
        "GPLv3 license",
    ),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("MIT License", "Expat License", "MIT-style license"),
    "MPL": ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0",
        "CC0 license",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "The Unlicense",
    ),
}

SENTENCES = {
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Common phrases that introduce a licence name.
PHRASINGS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {} International License.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
)
VERSIONS = ("", "", " 2.0", " 3.0", " 4.0", ", version 2", ", version 3", " or later")

# Hard negatives: used with the same phrasings, but do not refer to a known licence.
OTHER_NAMES = (
    "Artistic License",
    "Eclipse Public License",
    "European Union Public Licence",
    "Open Government Licence",
    "end user license agreement",
    "driver's license",
    "general public",
    "Freedom of Information Act",
    "MIT campus",
    "Apache web server",
    "GNU compiler",
    "Mozilla browser",
    "House of Commons",
    "creative attribution of sources",
    "rights of all people",
    "seats reserved for the public",
    "same domain",
)
