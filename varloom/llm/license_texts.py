"""Known licence sentences and the rules that turn them into SPDX identifiers.

In a sentence ``[a|b|]`` stands for one of several wordings, and ``<name>`` for
any few words, such as the holder of the copyright. Case, punctuation and line
breaks don't matter.
"""

from __future__ import annotations

_MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_ANY_USE = "Permission to use, copy, modify, and[/or|] distribute this software for any purpose with or without fee is hereby granted"

#: Known sentences by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-except": "except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http[s|]://www.apache.org/licenses/LICENSE-2.0",
    "apache-text": "Apache License Version 2.0, January 2004",
    "apache-apply": "How to apply the Apache License to your work",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": f"{_MIT}, subject to the following conditions:",
    "mit-0-grant": f"{_MIT}.",
    "mit-notice": "The above copyright notice and this permission notice [(including the next paragraph) |]shall be included in all copies or substantial portions of the Software.",
    "isc-grant": f"{_ANY_USE}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": f"{_ANY_USE}.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "[Neither the|The] name[s|] of <holder> may [not |]be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gnu-apply": "How to [Apply These Terms to Your New [Programs|Libraries]|use this License for your documents]",
    "mpl2-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-text": "Mozilla Public License Version 2.0 1. Definitions",
    "mpl2-apply": "Exhibit A - Source Code Form License Notice",
    "zlib-origin": "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, <author> waived all copyright and related or neighboring rights to",
    "cc0-text": "CC0 1.0 Universal",
    "boost-text": "Boost Software License - Version 1.0 - August 17th, 2003",
    "wtfpl-text": "Do What The Fuck You Want To Public License",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-short": "Licensed under CC BY 4.0.",
}
#: Licence and the sentences that state it, in order. The longest rule that fits at a sentence wins.
#: Sentences of a rule without a licence are a form to copy, as at the end of a licence's own text.
RULES: list[tuple[str | None, tuple[str, ...]]] = [
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("Apache-2.0", ("apache-grant", "apache-except")),
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-text",)),
    (None, ("apache-apply", "apache-grant", "apache-comply", "apache-copy")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("MPL-2.0", ("mpl2-grant",)),
    ("MPL-2.0", ("mpl2-text",)),
    (None, ("mpl2-apply", "mpl2-grant")),
    ("Zlib", ("zlib-origin",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-text",)),
    ("BSL-1.0", ("boost-text",)),
    ("WTFPL", ("wtfpl-text",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-short",)),
    ("CC-BY-4.0", ("cc-by-4-short",)),
]

_UNDER = "[under|under the|under a|under an|terms of|terms of the|conditions of the|subject to the] "
_V = "[version |v|v. |]"
#: Names that follow "under the", "terms of the" and the like.
_NAMED = {
    "MIT": "[MIT|Expat|MIT/X11|MIT (Expat)] [License|Licence]",
    "MIT-0": "[MIT-0|MIT No Attribution] License",
    "Apache-2.0": f"Apache [License |Software License |Public License |]{_V}2[.0|]",
    "BSD-2-Clause": "[BSD 2-Clause|2-Clause BSD|Simplified BSD|FreeBSD|BSD-2-Clause \"Simplified\"] License",
    "BSD-3-Clause": "[BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD|Revised BSD|BSD-3-Clause \"New\" or \"Revised\"] License",
    "0BSD": "[0BSD|BSD Zero Clause|Zero-Clause BSD] License",
    "ISC": "ISC License",
    "Zlib": "[zlib|zlib/libpng] License",
    "Unlicense": "Unlicense",
    "WTFPL": "WTFPL",
    "CC0-1.0": "[CC0|Creative Commons Zero|Creative Commons CC0]",
    "BSL-1.0": f"Boost [Software |]License[,|] {_V}1.0",
    "MPL-1.1": f"[Mozilla Public License|MPL] {_V}1.1",
    "MPL-2.0": f"[Mozilla Public License|MPL] {_V}2[.0|]",
    "EPL-1.0": f"[Eclipse Public License|EPL] {_V}1.0",
    "EPL-2.0": f"[Eclipse Public License|EPL] {_V}2.0",
    "CDDL-1.0": f"[Common Development and Distribution License|CDDL] [(CDDL) |]{_V}1.0",
    "Artistic-2.0": f"Artistic License {_V}2.0",
    "OFL-1.1": f"[SIL Open Font License|Open Font License|OFL] {_V}1.1",
    "EUPL-1.2": f"[European Union Public Licence|EUPL] {_V}1.2",
    "PostgreSQL": "PostgreSQL License",
    "PSF-2.0": "[PSF|Python Software Foundation] License",
}
for _licence, _name in _NAMED.items():
    SENTENCES[f"{_licence}-named"] = _UNDER + _name
    RULES.append((_licence, (f"{_licence}-named",)))
RULES.append(("CC0-1.0", ("cc0-text", "CC0-1.0-named")))

_LATER = "[ or later| or newer| or any later version| or (at your option) any later version|+]"
_OF = "[ of the License|]"
for _kind, _long, _versions, _date in (
    ("GPL", "General Public License", ("1", "2", "3"), {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "[Lesser|Library] General Public License", ("2", "2.1", "3"), {"2": "June 1991", "2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero General Public License", ("3",), {"3": "19 November 2007"}),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3"), {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"}),
):
    SENTENCES[f"{_kind.lower()}-grant"] = f"under the terms of the GNU {_long} as published by the Free Software Foundation"
    for _v in _versions:
        _id, _dot = f"{_kind}-{_v if '.' in _v else _v + '.0'}", "" if "." in _v else "[.0|]"
        _name = f"[GNU {_long} |GNU {_long} ({_kind}) |GNU {_kind} |{_kind} |GNU {_kind}|{_kind}]{_V}{_v}{_dot}"
        SENTENCES[f"{_id}-named"] = _UNDER + _name
        SENTENCES[f"{_id}-named-later"] = _UNDER + _name + _LATER
        SENTENCES[f"gnu{_v}-only"] = f"version {_v} of the License"
        SENTENCES[f"gnu{_v}-later"] = f"version {_v}{_OF}{_LATER}"
        RULES += [
            (f"{_id}-only", (f"{_id}-named",)),
            (f"{_id}-or-later", (f"{_id}-named-later",)),
            (f"{_id}-only", (f"{_kind.lower()}-grant", f"gnu{_v}-only")),
            (f"{_id}-or-later", (f"{_kind.lower()}-grant", f"gnu{_v}-later")),
            (None, ("gnu-apply", f"{_kind.lower()}-grant", f"gnu{_v}-later")),
            (None, ("gnu-apply", f"{_id}-named-later")),
        ]
        if _v in _date:
            SENTENCES[f"{_id}-text"] = f"GNU {_long} Version {_v}, {_date[_v]}"
            RULES.append((f"{_id}-only", (f"{_id}-text",)))

_CC = {"by": "Attribution", "sa": "Share[ |]Alike", "nc": "Non[ |]Commercial", "nd": "No[Derivatives|Derivs| Derivative Works| Derivatives]"}
for _parts in (("by",), ("by", "sa"), ("by", "nd"), ("by", "nc"), ("by", "nc", "sa"), ("by", "nc", "nd")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _id = f"CC-{'-'.join(_parts).upper()}-{_v}"
        _long = "-".join(_CC[p] for p in _parts)
        SENTENCES[f"{_id}-named"] = f"{_UNDER}[CC {' '.join(_parts)}|Creative Commons {' '.join(_parts)}|Creative Commons {_long}] [License |]{_V}{_v}"
        SENTENCES[f"{_id}-link"] = f"creativecommons.org/licenses/{'-'.join(_parts)}/{_v}"
        RULES += [(_id, (f"{_id}-named",)), (_id, (f"{_id}-link",)), (_id, (f"{_id}-named", f"{_id}-link"))]
