"""Built-in license templates: names and standard notices, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

PROPRIETARY = "LicenseRef-Proprietary"

# Common sentences that grant a license by name.
_GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
)

_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3 license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3 license"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3 license"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}

_GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)

# The operative passage of each license's standard header or text.
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("program", "Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": (
        f"{_BSD_NOTICE} 3. Neither the name of the copyright holder nor the names of its contributors may"
        " be used to endorse or promote products derived from this software without specific prior"
        " written permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format("program", "General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("program", "General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format("library", "Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("library", "Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` rows, several per license."""
    templates = [
        *_NOTICES.items(),
        *(
            (license, f"SPDX-License-Identifier: {license}")
            for license in _LICENSE_NAMES
        ),
        *(
            (license, grant.format(name))
            for license, names in _LICENSE_NAMES.items()
            for name in names
            for grant in _GRANT_TEMPLATES
        ),
    ]
    licenses, texts = (lit(list(column)) for column in zip(*templates))
    return (
        spark.range(1)
        .select(inline(arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )
