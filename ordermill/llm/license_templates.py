"""Reference texts for detecting common licences. Matching ignores case and punctuation."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for the licence ``label``. A ``phrase`` needs an exact match; other templates match fuzzily."""

    label: str
    text: str
    phrase: bool = False


PHRASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", phrase=True),
)

# Licence names as they appear in notices.
_LICENSE_NAMES = (
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public"),
    ("agpl", "GNU Affero General Public"),
    ("mpl-2", "Mozilla Public License, v. 2.0"),
    ("mpl-2", "Mozilla Public License, Version 2.0"),
    ("epl", "Eclipse Public License"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc0", "CC0 1.0 Universal"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", "BSD 3-Clause"),
    ("all-rights-reserved", "All rights reserved"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_GPL = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    *PHRASE_TEMPLATES,
    *(LicenseTemplate(label, text) for label, text in _LICENSE_NAMES),
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache-2", _APACHE),
    LicenseTemplate("bsd-2-clause", _BSD),
    LicenseTemplate("bsd-3-clause", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("gpl-2", _GPL.format(2)),
    LicenseTemplate("gpl-3", _GPL.format(3)),
    LicenseTemplate("unlicense", _UNLICENSE),
)
