"""Texts of common short licences without copyright lines, their titles, digests of long ones, and the names used in notices."""

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

_ISC_DISCLAIMER = """\
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# By SPDX identifier.
TEXTS = {
    "MIT": _MIT,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_DISCLAIMER}",
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
}

# Title lines that files of these licences begin with.
TITLES = {
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}

# Digests of the canonical form of long licences: of the whole file and, where it goes on after them, of
# all up to "END OF TERMS AND CONDITIONS".
DIGESTS = {
    "Apache-2.0": ["b0aeaec8ee978243aacf69ca821195d80ac33457eaf2fddd7e74ac8f27019342",
        "06e7844d55703340537212e8748eb152e3d3786c9ed24d7c396a8343b12cf44d"],
    "Artistic-1.0-Perl": ["3167403b592631df630b80993cd370b8efd2efc4ba9652d23a78965feb948433"],
    "CC0-1.0": ["a7bed473f9b907143e2aea7eae307ce91a6ff6898f380464b7096676ec52d79d"],
    "GFDL-1.2-only": ["2a3ae6b72d3bcbedb15839907dc00813a2376681d898d8c917462f6eb7edfa1e"],
    "GFDL-1.3-only": ["87bbf5927e6e6d155e6c5bee7d87f5eab2ee0807c5102bfd305c9eaef0988b2e"],
    "GPL-1.0-only": ["8f898d2ae7d558ce2c32f22e4f805edbd031aac0e284b7114be2701b1ed490fb",
        "b9417a714b87bc935bad2239a0e0b775067ba3ecc41496f8d15dc7bf7bb08940"],
    "GPL-2.0-only": ["20003443a99bb7b4823e54367e4c9b12dc9478dea4eda083b9685c61c1e5cdc3",
        "1be8a7ee203e430d716f4420192d9908a7c703e7c7aeac3ecaf9190b89a9105a"],
    "GPL-3.0-only": ["59e56187a963a4b25794b6b3379987f90b7f9f76cfbeb29ed3ca7fc5276316de",
        "78ec1656bb352476cab97f46599bc490da74b3c49eb47a271d73620325c4af66"],
    "LGPL-2.0-only": ["e9146b25bbf7e5b0662bfd0dc2eca4968edea7c8055f217e2963f453b34d5ff5",
        "b680b0753a64504577c33465eb2221c7a142d2ef1b3de6668cb914da6b2e6699"],
    "LGPL-2.1-only": ["78989b227efeb462e9b8620fadacf147c00c20c7cbe8267c3520ab0c99fc91e7",
        "e60d1d646184d3721ac4d71511e3d1aa4158f105055927aa8dfcf7baf67d8d1b"],
    "LGPL-3.0-only": ["c8f34e56d44629392415cee3cff8b69452c95915dfd403ed49f54ffae16da7fb"],
    "MPL-1.1": ["f18c6f9221b6d4cc6106ad8d2095d9df03f3f1887894d8e61208bfa6fe1e8b4a"],
    "MPL-2.0": ["b4daaf15841d38759f00936b4da54ff062d7ac4014a253447437db0d112ac3f4"],
}

# Names that notices use, by SPDX identifier.
NAMES = {
    "MIT": ["MIT", "the MIT License"],
    "ISC": ["ISC", "the ISC License"],
    "BSD-2-Clause": ["BSD-2-Clause", "the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["Apache-2.0", "the Apache License, Version 2.0"],
    "MPL-2.0": ["MPL-2.0", "the Mozilla Public License, version 2.0"],
    "GPL-2.0-only": ["GPL-2.0", "the GNU General Public License, version 2", "the GNU GPL, version 2"],
    "GPL-3.0-only": ["GPL-3.0", "the GNU General Public License, version 3", "the GNU GPL, version 3"],
    "LGPL-3.0-only": ["LGPL-3.0", "the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["AGPL-3.0", "the GNU Affero General Public License, version 3"],
} | {
    # All Creative Commons licences of version 4.0.
    f"CC-{parts}-4.0": [f"CC {parts} 4.0", f"CC-{parts}-4.0", f"Creative Commons {words} 4.0 International License"]
    for parts, words in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
}
