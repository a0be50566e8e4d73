"""Templates for license detection: public license names and the opening text of their standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that assigns `label` to any span with a word-level similarity of at least `min_similarity`."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


def phrase(label: str, text: str) -> LicenseTemplate:
    """Create a template that requires a word-for-word match."""
    return LicenseTemplate(text, label, text)


def notice(label: str, text: str) -> LicenseTemplate:
    """Create a fuzzy-match template for text long enough to be recognised with up to 30% of its words changed."""
    return LicenseTemplate(f"{label} notice", label, text, 0.7)


BASE_PHRASES = (
    phrase("mit", "MIT License"),
    phrase("apache", "Apache License"),
    phrase("gpl", "General Public License"),
)

OTHER_PHRASES = (
    phrase("agpl", "Affero General Public License"),
    phrase("lgpl", "Lesser General Public License"),
    phrase("mpl", "Mozilla Public License"),
    phrase("epl", "Eclipse Public License"),
    phrase("bsd", "BSD License"),
    phrase("bsd", "BSD 2-Clause"),
    phrase("bsd", "BSD 3-Clause"),
    phrase("mit", "SPDX-License-Identifier: MIT"),
    phrase("apache", "SPDX-License-Identifier: Apache"),
    phrase("gpl", "SPDX-License-Identifier: GPL"),
    phrase("cc0", "CC0 1.0"),
    phrase("cc-by", "CC BY 4.0"),
    phrase("cc-by", "Creative Commons Attribution 4.0"),
    phrase("cc-by-sa", "CC BY-SA"),
    phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase("cc-by-nc", "CC BY-NC"),
    phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase("cc-by-nd", "CC BY-ND"),
    phrase("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    phrase("all-rights-reserved", "All rights reserved"),
)

NOTICES = (
    notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions",
    ),
    notice(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    notice(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
