"""Published licence texts, names of licences, and words that licence comparison treats as one."""

from importlib.resources import files
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

# Short licences, with and without their title line.
LICENSES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + _MIT_GRANT),
    ("BSD-2-Clause", f"{_BSD_START}\n{_BSD_END}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD_START}\n{_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START}\n{_BSD_NAMES}\n{_BSD_END}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD_START}\n{_BSD_NAMES}\n{_BSD_END}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_END}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n"
            f"{_ISC_END}"),
    ("ISC", f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in "
            f"all copies.\n{_ISC_END}"),
    ("Zlib", _ZLIB),
    ("Zlib", "zlib License\n" + _ZLIB),
]



def published() -> list[tuple[str, str]]:
    """(license_id, text) of the long licences that the package holds as files."""
    return [(x.name.removesuffix(".txt"), x.read_text("utf-8"))
            for x in (files(__package__) / "published").iterdir() if x.name.endswith(".txt")]


# Licences with versions: the start of their ids, the versions, and the names that a version follows.
_VERSIONED = [
    ("AFL", ("1.1", "1.2", "2.0", "2.1", "3.0"), ["Academic Free License"]),
    ("AGPL", ("1.0", "3.0"), ["GNU AGPL", "GNU Affero General Public License", "Affero General Public License",
                              "GNU Affero General Public License (AGPL)"]),
    ("Apache", ("1.0", "1.1", "2.0"), ["Apache Software License", "ASL", "Apache Public License"]),
    ("Artistic", ("1.0", "2.0"), ["Perl Artistic License"]),
    ("BSL", ("1.0",), ["Boost Software License", "Boost License"]),
    ("BUSL", ("1.1",), ["Business Source License"]),
    ("CC0", ("1.0",), ["CC Zero", "Creative Commons Zero", "Creative Commons CC0", "Creative Commons Zero (CC0)"]),
    ("CDDL", ("1.0", "1.1"), ["Common Development and Distribution License",
                              "Common Development and Distribution License (CDDL)"]),
    ("CPL", ("1.0",), ["Common Public License"]),
    ("ECL", ("1.0", "2.0"), ["Educational Community License"]),
    ("Elastic", ("2.0",), ["ELv2"]),
    ("EPL", ("1.0", "2.0"), ["Eclipse Public License", "Eclipse Public License (EPL)"]),
    ("EUPL", ("1.0", "1.1", "1.2"), ["European Union Public License", "European Union Public License (EUPL)"]),
    ("GFDL", ("1.1", "1.2", "1.3"), ["GNU FDL", "GNU Free Documentation License",
                                     "GNU Free Documentation License (GFDL)"]),
    ("GPL", ("1.0", "2.0", "3.0"), ["GNU GPL", "GNU General Public License", "General Public License",
                                    "GNU General Public License (GPL)", "GNU Public License"]),
    ("LGPL", ("2.0", "2.1", "3.0"), ["GNU LGPL", "GNU Lesser General Public License", "Lesser General Public License",
                                     "GNU Library General Public License", "GNU Lesser General Public License (LGPL)"]),
    ("MPL", ("1.0", "1.1", "2.0"), ["Mozilla Public License", "Mozilla Public License (MPL)"]),
    ("ODbL", ("1.0",), ["Open Database License", "Open Data Commons Open Database License",
                        "Open Database License (ODbL)"]),
    ("ODC-By", ("1.0",), ["Open Data Commons Attribution License"]),
    ("OFL", ("1.0", "1.1"), ["SIL OFL", "SIL Open Font License", "Open Font License"]),
    ("OSL", ("1.0", "2.0", "2.1", "3.0"), ["Open Software License"]),
    ("PDDL", ("1.0",), ["Open Data Commons Public Domain Dedication and License", "Public Domain Dedication and License"]),
    ("PHP", ("3.0", "3.01"), []),
    ("SSPL", ("1.0",), ["Server Side Public License"]),
    ("ZPL", ("1.1", "2.0", "2.1"), ["Zope Public License"]),
]

_UNVERSIONED = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause", "BSD 0-Clause"],
    "BSD": ["BSD-style"],
    "BSD-2-Clause": ["2-Clause BSD", "Two-Clause BSD", "BSD Two-Clause", "Simplified BSD", "FreeBSD",
                     'BSD 2-Clause "Simplified"'],
    "BSD-3-Clause": ["3-Clause BSD", "Three-Clause BSD", "BSD Three-Clause", "New BSD", "Modified BSD", "Revised BSD",
                     'BSD 3-Clause "New" or "Revised"'],
    "BSD-4-Clause": ["4-Clause BSD", "Four-Clause BSD", "Original BSD", 'BSD 4-Clause "Original" or "Old"'],
    "ISC": ["Internet Systems Consortium", "ISC (ISCL)"],
    "MIT": ["Expat", "MIT (MIT)", "MIT/Expat", "Expat (MIT)", "MIT (Expat)", "MIT-style"],
    "MIT-0": ["MIT No Attribution"],
    "MS-PL": ["Microsoft Public License", "Microsoft Public License (Ms-PL)"],
    "MS-RL": ["Microsoft Reciprocal License"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "PostgreSQL": [],
    "PSF-2.0": ["Python Software Foundation License", "PSF License", "Python Software Foundation License Version 2"],
    "Unlicense": [],
    "WTFPL": ["Do What The F*ck You Want To Public License"],
    "X11": ["MIT/X11", "X11 (MIT)"],
    "Zlib": ["zlib/libpng"],
}

_CC_TERMS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share-Alike"],
             "ND": ["NoDerivatives", "No-Derivatives", "NoDerivs", "No-Derivs"]}
_CC_KINDS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]


def license_names() -> list[tuple[str, str]]:
    """(license_id, name) of common licences in full, in short and as SPDX identifier.

    An id with a version stands for "only" and "or later" alike; a name without version has the id without it.
    """
    kinds = [(f"CC-{kind}", ("1.0", "2.0", "2.5", "3.0", "4.0"),
              [f"Creative Commons {kind}", *(f"{start} {'-'.join(terms)}" for start in ("Creative Commons", "CC")
                                             for terms in product(*(_CC_TERMS[t] for t in kind.split("-"))))])
             for kind in _CC_KINDS]
    out = [(name, x) for name, others in _UNVERSIONED.items() for x in (name, *others)]
    for start, versions, names in [*_VERSIONED, *kinds]:
        for version in ("", *versions):
            name = f"{start}-{version}".rstrip("-")
            full = [f"{x} {version}" for x in names]
            out += [(name, x) for x in (name, *full, *(f"{x} ({name})" for x in full))]
    return out


# Lines that state a work's terms without naming a licence.
NOTICES = [("ARR", "All rights reserved.")]

# Spellings that licence comparison treats as the same word.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "https": "http", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "licenced": "licensed", "licences": "licenses",
    "maximise": "maximize", "merchantibility": "merchantability", "modelled": "modeled", "modelling": "modeling",
    "offence": "offense", "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "owner": "holder", "owners": "holders", "practise": "practice", "programme": "program", "realise": "realize",
    "recognise": "recognize", "signalling": "signaling", "sublicence": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}
