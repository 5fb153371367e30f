"""Reference texts for licence classifier training and template matching."""

# Standard notices and opening clauses of public licences, keyed by family.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under a Creative Commons Attribution 3.0 Unported License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "Licensed under CC0 1.0 Universal.",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Common notice prefixes; data augmentation may replace the first with any of the others.
NOTICE_PREFIXES = (
    "Licensed under",
    "Available under",
    "Distributed under",
    "Distributed under the terms of",
    "Published under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
)

# Synthetic sentences that resemble a notice but match no licence family.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate agreement.",
    "Licensed under the Example Community License, version 2.",
    "Licensed under a commercial license.",
    "You need a license to drive on a public road.",
    "The Apache web server was updated to version 2.0.",
    "She studied at MIT and worked on free software.",
    "All tables are reserved, and all rights of way are marked.",
    "The general public was not told about version 3.",
    "Creative people met in the commons for international work.",
    "He was released under the conditions of his bail.",
    "Permission to use the hall was granted by the council.",
    "The domain was opened to the public.",
    "Please cc the team by 4.",
)
