"""Reference texts used to train the licence classifier and check its predictions."""

# Standard notice templates for each licence family.
TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Distributed under the terms of the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Marked with CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Phrases that can precede or follow a notice without changing its licence family.
CONTEXT_PHRASES = (
    "This work is",
    "This project is",
    "The code is",
    "This file is",
    "Copyright (c) 2020 the authors.",
    "version 2",
    "version 3",
    "or any later version",
    "See the LICENSE file for details.",
)

# Sentences that share vocabulary with licence notices but belong to none of the families above.
HARD_NEGATIVES = (
    "Licensed under the Open Font License, Version 1.1.",
    "Released under the Artistic License 2.0.",
    "Distributed under the terms of the Boost Software License, Version 1.0.",
    "Licensed under the Eclipse Public License.",
    "SPDX-License-Identifier: Zlib",
    "The restaurant is licensed under the new act.",
    "The prisoners were released under the terms of an amnesty.",
    "You need a license to drive on a public road.",
    "They studied at MIT and later worked on free software.",
    "The Apache helicopter, version 2.0, was shown to the general public.",
    "All seats are reserved, and all people have rights.",
    "A gnu grazed on the commons, which is open to the public.",
    "The domain of this function is all numbers from 0 to 4.",
    "No permission is needed to use or modify this form.",
    "Mozilla released a creative new browser for BSD systems.",
)
