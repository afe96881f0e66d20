"""Signature rules for licence texts, over words in lower case with one space between them.

Each licence has a keyword that any of its signatures contains, hand-written patterns of
its name, its identifier as used in SPDX tags, and the end of its usual address. Common licences
are also known by the opening words of their text.
"""

from __future__ import annotations

from dataclasses import dataclass

V = r"(?:version |v )?"
#: label, keyword, name patterns, identifier, address ("" where there is none)
LICENCES = [
    ("mit", "mit", ["mit license", "mit licence", "mit x11 license"], "mit", "opensource org licenses mit"),
    ("mit", "expat", ["expat license"], "", ""),
    ("mit-0", "mit", ["mit no attribution(?: license)?", "mit license no attribution"], "mit 0", "opensource org licenses mit 0"),
    ("apache-2.0", "apache", [f"apache (?:software )?licen[sc]e {V}2(?: 0)?", "apache 2(?: 0)? licen[sc]e"], "apache 2 0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", [f"apache (?:software )?licen[sc]e {V}1 1"], "apache 1 1", "apache org licenses license 1 1"),
    ("apache", "apache", ["apache (?:software )?licen[sc]e", "apache style licen[sc]e"], "apache", "apache org licenses"),
    ("gpl-3.0", "gpl", ["gnu gpl (?:version |v )?3(?: 0)?", "gplv3", "gpl v ?3(?: 0)?"], "gpl 3 0(?: only| or later)?", "gnu org licenses gpl 3 0"),
    ("gpl-3.0", "general", [f"(?:gnu )?general public licen[sc]e {V}3(?: 0)?"], "", ""),
    ("gpl-2.0", "gpl", ["gnu gpl (?:version |v )?2(?: 0)?", "gplv2", "gpl v ?2(?: 0)?"], "gpl 2 0(?: only| or later)?", "gnu org licenses old licenses gpl 2 0"),
    ("gpl-2.0", "general", [f"(?:gnu )?general public licen[sc]e {V}2(?: 0)?"], "", ""),
    ("gpl", "general", ["(?:gnu )?general public licen[sc]e"], "", ""),
    ("gpl", "gpl", ["gnu gpl", "gpl licen[sc]ed?"], "gpl", "gnu org licenses gpl"),
    ("lgpl-3.0", "lesser", [f"(?:gnu )?lesser general public licen[sc]e {V}3(?: 0)?"], "", ""),
    ("lgpl-3.0", "lgpl", ["lgplv3", "lgpl v ?3(?: 0)?"], "lgpl 3 0(?: only| or later)?", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "lesser", [f"(?:gnu )?lesser general public licen[sc]e {V}2 1"], "", ""),
    ("lgpl-2.1", "lgpl", ["lgplv2 1", "lgpl v ?2 1"], "lgpl 2 1(?: only| or later)?", "gnu org licenses old licenses lgpl 2 1"),
    ("lgpl-2.0", "library", [f"(?:gnu )?library general public licen[sc]e(?: {V}2(?: 0)?)?"], "", ""),
    ("lgpl", "lesser", ["(?:gnu )?lesser general public licen[sc]e"], "", ""),
    ("agpl-3.0", "affero", [f"(?:gnu )?affero general public licen[sc]e(?: {V}3(?: 0)?)?"], "", ""),
    ("agpl-3.0", "agpl", ["agplv3", "agpl v ?3(?: 0)?"], "agpl 3 0(?: only| or later)?", "gnu org licenses agpl 3 0"),
    ("gfdl", "documentation", ["gnu free documentation licen[sc]e(?: version 1 [123])?"], "", ""),
    ("gfdl", "gfdl", ["gnu gfdl", "gfdl licen[sc]ed?"], "gfdl 1 [123](?: only| or later)?", ""),
    ("bsd-2-clause", "bsd", ["(?:bsd )?2 clause bsd licen[sc]e", "simplified bsd licen[sc]e"], "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-2-clause", "freebsd", ["freebsd licen[sc]e"], "", ""),
    ("bsd-3-clause", "bsd", ["3 clause bsd licen[sc]e", "new bsd licen[sc]e", "modified bsd licen[sc]e", "revised bsd licen[sc]e"], "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", ["4 clause bsd licen[sc]e", "original bsd licen[sc]e"], "bsd 4 clause", ""),
    ("0bsd", "bsd", ["zero clause bsd(?: licen[sc]e)?"], "0bsd", "opensource org licenses 0bsd"),
    ("bsd", "bsd", ["bsd (?:style )?licen[sc]e"], "bsd", "opensource org licenses bsd license"),
    ("isc", "isc", ["isc licen[sc]e", "internet systems consortium licen[sc]e isc"], "isc", "opensource org licenses isc"),
    ("mpl-2.0", "mozilla", [f"mozilla public licen[sc]e {V}2(?: 0)?"], "", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-2.0", "mpl", ["mpl v?2(?: 0)?"], "mpl 2 0", ""),
    ("mpl-1.1", "mozilla", [f"mozilla public licen[sc]e {V}1 1"], "", "mozilla org (?:en us )?mpl 1 1"),
    ("mpl", "mozilla", ["mozilla public licen[sc]e"], "", ""),
    ("epl-2.0", "eclipse", [f"eclipse public licen[sc]e {V}2(?: 0)?"], "", "eclipse org legal epl 2 0"),
    ("epl-1.0", "eclipse", [f"eclipse public licen[sc]e {V}1(?: 0)?"], "", "eclipse org legal epl v10"),
    ("epl", "eclipse", ["eclipse public licen[sc]e", "eclipse distribution licen[sc]e"], "", ""),
    ("cddl", "cddl", ["cddl licen[sc]e", "cddl 1 [01]"], "cddl 1 [01]", ""),
    ("cddl", "common", ["common development and distribution licen[sc]e"], "", ""),
    ("cpl-1.0", "common", ["common public licen[sc]e(?: version 1 0)?"], "", ""),
    ("cpal-1.0", "common", ["common public attribution licen[sc]e"], "", ""),
    ("artistic-2.0", "artistic", [f"artistic licen[sc]e {V}2(?: 0)?"], "artistic 2 0", "opensource org licenses artistic license 2 0"),
    ("artistic", "artistic", ["artistic licen[sc]e"], "artistic 1 0", ""),
    ("bsl-1.0", "boost", ["boost software licen[sc]e(?: version 1 0)?"], "", "boost org license 1 0 txt"),
    ("zlib", "zlib", ["zlib licen[sc]e", "zlib libpng licen[sc]e"], "zlib", "opensource org licenses zlib"),
    ("unlicense", "unlicense", ["the unlicense"], "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", ["wtfpl(?: version 2)?"], "wtfpl", "wtfpl net"),
    ("cc0-1.0", "cc0", ["cc0(?: 1 0)?(?: universal)?"], "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    ("cc-by-nc-nd", "nd", ["cc by nc nd(?: [1-4] [05])?"], "cc by nc nd [1-4] [05]", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "sa", ["cc by nc sa(?: [1-4] [05])?"], "cc by nc sa [1-4] [05]", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "nc", ["cc by nc(?: [1-4] [05])?"], "cc by nc [1-4] [05]", "creativecommons org licenses by nc"),
    ("cc-by-nd", "nd", ["cc by nd(?: [1-4] [05])?"], "cc by nd [1-4] [05]", "creativecommons org licenses by nd"),
    ("cc-by-sa", "sa", ["cc by sa(?: [1-4] [05])?"], "cc by sa [1-4] [05]", "creativecommons org licenses by sa"),
    ("cc-by", "cc", ["cc by(?: [1-4] [05])?"], "cc by [1-4] [05]", "creativecommons org licenses by"),
    ("cc-by-nc-nd", "creative", ["creative commons attribution non ?commercial no ?deriv(?:ative)?s"], "", ""),
    ("cc-by-nc-sa", "creative", ["creative commons attribution non ?commercial share ?alike"], "", ""),
    ("cc-by-nc", "creative", ["creative commons attribution non ?commercial"], "", ""),
    ("cc-by-nd", "creative", ["creative commons attribution no ?deriv(?:ative)?s"], "", ""),
    ("cc-by-sa", "creative", ["creative commons attribution share ?alike"], "", ""),
    ("cc-by", "creative", ["creative commons attribution"], "", ""),
    ("eupl", "eupl", ["eupl(?: v?1 [012])?"], "eupl 1 [012]", ""),
    ("eupl", "european", ["european union public licen[sc]e(?: v ?1 [012])?"], "", ""),
    ("ofl-1.1", "sil", ["sil open font licen[sc]e(?: version 1 1)?"], "", "scripts sil org ofl"),
    ("odbl", "database", ["open (?:data commons open )?database licen[sc]e"], "", ""),
    ("odbl", "odbl", ["odbl 1 0"], "odbl 1 0", "opendatacommons org licenses odbl"),
    ("python-2.0", "python", ["python software foundation licen[sc]e(?: version 2)?"], "python 2 0", "python org psf license"),
    ("php-3.01", "php", ["php licen[sc]e(?: version 3 01)?"], "php 3 01", "php net license 3 01 txt"),
    ("ruby", "ruby", ["ruby licen[sc]e"], "ruby", ""),
    ("openssl", "openssl", ["openssl licen[sc]e"], "openssl", ""),
    ("postgresql", "postgresql", ["postgresql licen[sc]e"], "postgresql", "opensource org licenses postgresql"),
    ("ms-pl", "microsoft", ["microsoft public licen[sc]e"], "", ""),
    ("ms-rl", "microsoft", ["microsoft reciprocal licen[sc]e"], "", ""),
    ("bsl-1.1", "business", ["business source licen[sc]e(?: 1 1)?"], "", ""),
    ("sspl-1.0", "side", ["server side public licen[sc]e"], "", ""),
    ("elastic-2.0", "elastic", ["elastic licen[sc]e(?: 2 0)?"], "elastic 2 0", ""),
    ("open-government", "government", ["open government licen[sc]e(?: v ?[123] 0)?"], "", ""),
    ("public-domain", "public", ["(?:released|placed|dedicated|put) (?:in|into|to) the public domain"], "", ""),
    ("all-rights-reserved", "rights", ["all rights reserved"], "", ""),
    ("unspecified", "under", ["(?:licensed|released|distributed) under"], "", ""),
]


#: label, keyword and the words with which the licence's own text, or its usual notice, opens
WORDINGS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3.0", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl-3.0", "general", "gnu general public license version 3 29 june 2007"),
    ("gpl-2.0", "general", "gnu general public license version 2 june 1991"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
]


@dataclass(frozen=True)
class Rule:
    """A signature: lower ranks win where one detection contains another; ``sure`` is the confidence of a hit."""

    label: str
    keyword: str
    pattern: str
    rank: int
    sure: float


def rules() -> list[Rule]:
    """All rules: identifier tags first, then addresses, licence statements, bare names, and hints."""
    out = [Rule(label, keyword, wording, 2, 0.95) for label, keyword, wording in WORDINGS]
    for label, keyword, names, tag, address in LICENCES:
        weak = label in ("unspecified", "all-rights-reserved")
        if tag:
            out.append(Rule(label, "spdx", f"spdx license identifier {tag}", 1, 1.0))
        if address:
            out.append(Rule(label, "org" if " org " in f" {address} " else keyword, address, 2, 0.95))
        for name in names:
            if not weak:
                stated = f"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?(?:gnu )?{name}"
                out.append(Rule(label, keyword, stated, 3, 0.9))
            out.append(Rule(label, keyword, name, 5 if weak else 4, 0.4 if weak else 0.8))
    return out
