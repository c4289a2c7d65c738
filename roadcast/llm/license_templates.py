"""Text templates used to detect licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license `label`.

    A template without a `key` is a phrase and must match word for word. A template with a `key` is
    a notice and allows edits, except in the key words, which distinguish it from similar notices.
    """

    label: str
    text: str
    key: str | None = None


# The most common ways of naming the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional license names and rights statements.
MORE_PHRASES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
)

# The opening text of the standard notices that these licenses ask their users to include.
NOTICES = (
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        key="the Apache License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        key="source and binary",
    ),
    LicenseTemplate(
        "gpl-2",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
        key="GNU General Public ... either version 2",
    ),
    LicenseTemplate(
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        key="GNU General Public ... either version 3",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        key="or without fee",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        key="free of charge",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        key="Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        key="free and unencumbered",
    ),
)

TEMPLATES = (*BASE_PHRASES, *MORE_PHRASES, *NOTICES)
