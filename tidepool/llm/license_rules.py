"""Signature rules for software and content licences."""

from __future__ import annotations

from typing import NamedTuple

#: Parts of the full names of Creative Commons licences.
ALIKE, UNPAID, UNCHANGED = "share(?: )?alike", "non(?: )?commercial", "no(?: )?deriv(?:s|atives?)(?: works)?"
EDITION = "(?: [1-4] [05])?(?: (?:international|unported|generic))?"

#: Lower-case words of a licence's name as a pattern, where ``V`` stands for an optional "version" or "v".
#: A gap that may be missing is written ``(?: )?``.
#: Columns: label, a word that every match has, name, identifier in SPDX style.
LICENSES = [
    ("afl-3.0", "academic", "academic free license V?3 0", "afl 3 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: V?3(?: 0)?)?", "agpl 3 0"),
    ("apache-1.1", "apache", "apache(?: software)? license V?1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license V?2(?: 0)?", "apache 2 0"),
    ("apsl-2.0", "apple", "apple public source license(?: V?2(?: 0)?)?", "apsl 2 0"),
    ("artistic-1.0", "artistic", "artistic license V?1 0", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: V?2(?: 0)?)?", "artistic 2 0"),
    ("beerware", "beer", "beer ware license(?: revision 42)?", "beerware"),
    ("beerware", "beerware", "beerware license(?: revision 42)?", "beerware"),
    ("blueoak-1.0.0", "oak", "blue oak model license(?: 1 0 0)?", "blueoak 1 0 0"),
    ("bsd-1-clause", "bsd", "(?:1|one) clause bsd license", "bsd 1 clause"),
    ("bsd-2-clause", "bsd", "(?:(?:2|two) clause|simplified|freebsd) bsd license", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:(?:3|three) clause|new|modified|revised) bsd license", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:(?:4|four) clause|original) bsd license", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd license", "0bsd"),
    ("bsd", "bsd", "bsd(?: style)? license", "bsd"),
    ("bsl-1.0", "boost", "boost software license(?: V?1 0)?", "bsl 1 0"),
    ("busl-1.1", "business", "business source license(?: V?1 1)?", "busl 1 1"),
    ("cc-by-1.0", "cc", "cc by 1 0", "cc by 1 0"),
    ("cc-by-2.0", "cc", "cc by 2 0", "cc by 2 0"),
    ("cc-by-2.5", "cc", "cc by 2 5", "cc by 2 5"),
    ("cc-by-3.0", "cc", "cc by 3 0", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-sa", "cc", "cc by sa", "cc by sa"),
    ("cc-by-nd-3.0", "cc", "cc by nd 3 0", "cc by nd 3 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0", "cc by nd 4 0"),
    ("cc-by-nd", "cc", "cc by nd", "cc by nd"),
    ("cc-by-nc-3.0", "cc", "cc by nc 3 0", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nc", "cc", "cc by nc", "cc by nc"),
    ("cc-by-nc-sa-3.0", "cc", "cc by nc sa 3 0", "cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0", "cc by nc sa 4 0"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc-nd-3.0", "cc", "cc by nc nd 3 0", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0", "cc by nc nd 4 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", "cc by nc nd"),
    ("cc-by", "commons", f"creative commons attribution{EDITION}", "cc by"),
    ("cc-by-sa", "commons", f"creative commons attribution {ALIKE}{EDITION}", "cc by sa"),
    ("cc-by-nc", "commons", f"creative commons attribution {UNPAID}{EDITION}", "cc by nc"),
    ("cc-by-nd", "commons", f"creative commons attribution {UNCHANGED}{EDITION}", "cc by nd"),
    ("cc-by-nc-sa", "commons", f"creative commons attribution {UNPAID} {ALIKE}{EDITION}", "cc by nc sa"),
    ("cc-by-nc-nd", "commons", f"creative commons attribution (?:{UNPAID} {UNCHANGED}|{UNCHANGED} {UNPAID}){EDITION}", "cc by nc nd"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc0-1.0", "commons", "creative commons zero(?: V?1 0)?", "cc0 1 0"),
    ("cddl-1.0", "distribution", "common development and distribution license(?: V?1 0)?", "cddl 1 0"),
    ("cecill-2.1", "cecill", "cecill(?: free software)? license(?: agreement)?(?: V?2 1)?", "cecill 2 1"),
    ("cpl-1.0", "common", "common public license(?: V?1 0)?", "cpl 1 0"),
    ("ecl-2.0", "educational", "educational community license(?: V?2 0)?", "ecl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license V?1 0", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: V?2 0)?", "epl 2 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: V?1 2)?", "eupl 1 2"),
    ("fdl-1.3", "gnu", "gnu free documentation license(?: V?1 [123])?", "gfdl 1 3"),
    ("gpl-1.0", "gnu", "gnu general public license V?1(?: 0)?", "gpl 1 0"),
    ("gpl-2.0", "gnu", "gnu general public license V?2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu general public license V?3(?: 0)?", "gpl 3 0"),
    ("gpl", "gnu", "gnu (?:general public license|gpl)", "gpl"),
    ("hpnd", "permission", "historical permission notice and disclaimer", "hpnd"),
    ("ipl-1.0", "ibm", "ibm public license(?: V?1 0)?", "ipl 1 0"),
    ("isc", "isc", "isc license", "isc"),
    ("lgpl-2.1", "gnu", "gnu (?:lesser|library) general public license V?2(?: [01])?", "lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu lesser general public license V?3(?: 0)?", "lgpl 3 0"),
    ("lgpl", "gnu", "gnu (?:lesser|library) (?:general public license|gpl)", "lgpl"),
    ("lppl-1.3c", "latex", "latex project public license(?: V?1 3c?)?", "lppl 1 3c"),
    ("mit-0", "mit", "mit (?:no attribution license|license no attribution)", "mit 0"),
    ("mit", "mit", "mit license", "mit"),
    ("mpl-1.1", "mozilla", "mozilla public license V?1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: V?2(?: 0)?)?", "mpl 2 0"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("mulanpsl-2.0", "mulan", "mulan psl V?2", "mulanpsl 2 0"),
    ("ncsa", "illinois", "university of illinois ncsa open source license", "ncsa"),
    ("odbl-1.0", "database", "open database license(?: V?1 0)?", "odbl 1 0"),
    ("odc-by-1.0", "data", "open data commons attribution license(?: V?1 0)?", "odc by 1 0"),
    ("ofl-1.1", "font", "sil open font license(?: V?1 1)?", "ofl 1 1"),
    ("osl-3.0", "open", "open software license(?: V?3 0)?", "osl 3 0"),
    ("pddl-1.0", "public", "public domain dedication and license(?: V?1 0)?", "pddl 1 0"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("psf-2.0", "python", "python software foundation license(?: V?2)?", "psf 2 0"),
    ("qpl-1.0", "public", "q public license(?: V?1 0)?", "qpl 1 0"),
    ("sspl-1.0", "server", "server side public license(?: V?1)?", "sspl 1 0"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense"),
    ("upl-1.0", "permissive", "universal permissive license(?: V?1 0)?", "upl 1 0"),
    ("vim", "vim", "vim license", "vim"),
    ("w3c", "w3c", "w3c software(?: notice and)? license", "w3c"),
    ("wtfpl", "public", "do what the fuck you want to public license", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib"),
    ("zpl-2.1", "zope", "zope public license(?: V?2 1)?", "zpl 2 1"),
    ("cc-by-sa-1.0", "cc", "cc by sa 1 0", "cc by sa 1 0"),
    ("cc-by-sa-2.0", "cc", "cc by sa 2 0", "cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc", "cc by sa 2 5", "cc by sa 2 5"),
    ("cc-by-nd-1.0", "cc", "cc by nd 1 0", "cc by nd 1 0"),
    ("cc-by-nd-2.0", "cc", "cc by nd 2 0", "cc by nd 2 0"),
    ("cc-by-nd-2.5", "cc", "cc by nd 2 5", "cc by nd 2 5"),
    ("cc-by-nc-1.0", "cc", "cc by nc 1 0", "cc by nc 1 0"),
    ("cc-by-nc-2.0", "cc", "cc by nc 2 0", "cc by nc 2 0"),
    ("cc-by-nc-2.5", "cc", "cc by nc 2 5", "cc by nc 2 5"),
    ("cc-by-nc-sa-1.0", "cc", "cc by nc sa 1 0", "cc by nc sa 1 0"),
    ("cc-by-nc-sa-2.0", "cc", "cc by nc sa 2 0", "cc by nc sa 2 0"),
    ("cc-by-nc-sa-2.5", "cc", "cc by nc sa 2 5", "cc by nc sa 2 5"),
    ("cc-by-nc-nd-1.0", "cc", "cc by nc nd 1 0", "cc by nc nd 1 0"),
    ("cc-by-nc-nd-2.0", "cc", "cc by nc nd 2 0", "cc by nc nd 2 0"),
    ("cc-by-nc-nd-2.5", "cc", "cc by nc nd 2 5", "cc by nc nd 2 5"),
    ("aal", "attribution", "attribution assurance license", "aal"),
    ("adsl", "amazon", "amazon digital services license", "adsl"),
    ("apl-1.0", "adaptive", "adaptive public license(?: V?1 0)?", "apl 1 0"),
    ("bittorrent-1.1", "bittorrent", "bittorrent open source license(?: V?1 1)?", "bittorrent 1 1"),
    ("bsd-3-clause-clear", "clear", "clear bsd license", "bsd 3 clause clear"),
    ("c-uda-1.0", "computational", "computational use of data agreement(?: V?1 0)?", "c uda 1 0"),
    ("cal-1.0", "cryptographic", "cryptographic autonomy license(?: V?1 0)?", "cal 1 0"),
    ("catosl-1.1", "trusted", "computer associates trusted open source license(?: V?1 1)?", "catosl 1 1"),
    ("cdla-permissive-2.0", "community", "community data license agreement permissive(?: V?2 0)?", "cdla permissive 2 0"),
    ("cdla-sharing-1.0", "community", "community data license agreement sharing(?: V?1 0)?", "cdla sharing 1 0"),
    ("cecill-b", "cecill", "cecill b(?: free software)? license(?: agreement)?", "cecill b"),
    ("cecill-c", "cecill", "cecill c(?: free software)? license(?: agreement)?", "cecill c"),
    ("cern-ohl-p-2.0", "cern", "cern open hardware licen[cs]e V?2 permissive", "cern ohl p 2 0"),
    ("cern-ohl-s-2.0", "cern", "cern open hardware licen[cs]e V?2 strongly reciprocal", "cern ohl s 2 0"),
    ("cern-ohl-w-2.0", "cern", "cern open hardware licen[cs]e V?2 weakly reciprocal", "cern ohl w 2 0"),
    ("cpal-1.0", "attribution", "common public attribution license(?: V?1 0)?", "cpal 1 0"),
    ("cpol-1.02", "project", "code project open license(?: V?1 02)?", "cpol 1 02"),
    ("d-fsl-1.0", "deutsche", "deutsche freie software lizenz", "d fsl 1 0"),
    ("efl-2.0", "eiffel", "eiffel forum license(?: V?2(?: 0)?)?", "efl 2 0"),
    ("elastic-2.0", "elastic", "elastic license(?: V?2(?: 0)?)?", "elastic 2 0"),
    ("entessa", "entessa", "entessa public license(?: V?1 0)?", "entessa"),
    ("etalab-2.0", "etalab", "etalab open licen[cs]e(?: V?2 0)?", "etalab 2 0"),
    ("eudatagrid", "datagrid", "eu datagrid software license", "eudatagrid"),
    ("fair", "fair", "fair license", "fair"),
    ("frameworx-1.0", "frameworx", "frameworx open license(?: V?1 0)?", "frameworx 1 0"),
    ("ftl", "freetype", "freetype(?: project)? license", "ftl"),
    ("hippocratic-2.1", "hippocratic", "hippocratic license(?: V?2 1)?", "hippocratic 2 1"),
    ("icu", "icu", "icu license", "icu"),
    ("ijg", "jpeg", "independent jpeg group license", "ijg"),
    ("imagemagick", "imagemagick", "imagemagick license", "imagemagick"),
    ("intel", "intel", "intel open source license", "intel"),
    ("ipa", "font", "ipa font license", "ipa"),
    ("json", "json", "json license", "json"),
    ("lal-1.3", "art", "(?:licence art libre|free art license)(?: V?1 3)?", "lal 1 3"),
    ("libpng-2.0", "png", "png reference library license(?: V?2)?", "libpng 2 0"),
    ("liliq-p-1.1", "québec", "licence libre du québec permissive", "liliq p 1 1"),
    ("lpl-1.02", "lucent", "lucent public license(?: V?1 02)?", "lpl 1 02"),
    ("miros", "miros", "miros licen[cs]e", "miros"),
    ("motosoto", "motosoto", "motosoto license", "motosoto"),
    ("multics", "multics", "multics license", "multics"),
    ("nasa-1.3", "nasa", "nasa open source agreement(?: V?1 3)?", "nasa 1 3"),
    ("naumen", "naumen", "naumen public license", "naumen"),
    ("ngpl", "nethack", "nethack general public license", "ngpl"),
    ("nokia", "nokia", "nokia open source license", "nokia"),
    ("nosl", "netizen", "netizen open source license", "nosl"),
    ("npl-1.1", "netscape", "netscape public license(?: V?1 1)?", "npl 1 1"),
    ("nposl-3.0", "profit", "non profit open software license(?: V?3 0)?", "nposl 3 0"),
    ("oclc-2.0", "oclc", "oclc research public license(?: V?2 0)?", "oclc 2 0"),
    ("ogl-uk-3.0", "government", "open government licen[cs]e(?: V?3 0)?", "ogl uk 3 0"),
    ("ogtsl", "group", "open group test suite license", "ogtsl"),
    ("oldap-2.8", "openldap", "openldap public license(?: V?2 8)?", "oldap 2 8"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("php-3.01", "php", "php license(?: V?3 01)?", "php 3 01"),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform noncommercial license(?: 1 0 0)?", "polyform noncommercial 1 0 0"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business license(?: 1 0 0)?", "polyform small business 1 0 0"),
    ("rpl-1.5", "reciprocal", "reciprocal public license(?: V?1 5)?", "rpl 1 5"),
    ("rpsl-1.0", "realnetworks", "realnetworks public source license(?: V?1 0)?", "rpsl 1 0"),
    ("rscpl", "ricoh", "ricoh source code public license", "rscpl"),
    ("ruby", "ruby", "ruby license", "ruby"),
    ("simpl-2.0", "simple", "simple public license(?: V?2 0)?", "simpl 2 0"),
    ("sissl", "sun", "sun industry standards source license", "sissl"),
    ("sleepycat", "sleepycat", "sleepycat license", "sleepycat"),
    ("spl-1.0", "sun", "sun public license(?: V?1 0)?", "spl 1 0"),
    ("tcl", "tcl", "tcl(?: tk)? license", "tcl"),
    ("ucl-1.0", "upstream", "upstream compatibility license(?: V?1 0)?", "ucl 1 0"),
    ("unicode-3.0", "unicode", "unicode license(?: V?3)?", "unicode 3 0"),
    ("vsl-1.0", "vovida", "vovida software license(?: V?1 0)?", "vsl 1 0"),
    ("watcom-1.0", "watcom", "sybase open watcom public license(?: V?1 0)?", "watcom 1 0"),
    ("x11", "x11", "x11 license", "x11"),
    ("xnet", "net", "x net license", "xnet"),
    ("zend-2.0", "zend", "zend(?: engine)? license(?: V?2 0)?", "zend 2 0"),
]

_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions? (?:are|is) met"
_SOURCE = "(?: 1| a)? redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
_BINARY = (
    "(?: 2| b)? redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution"
)
_GRANTED = "permission is hereby granted free of charge to any person obtaining a copy of"
_MIT = f"{_GRANTED} this software and associated documentation files"
_MIT_RIGHTS = (
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
)
_ANY_USE = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_WITH_MANUAL = "permission to use copy modify and distribute this software and its documentation for any purpose"
_GNU = "(?:you can|you may) redistribute it and or modify it under the terms of the gnu"
_ISSUED = "as published by the free software foundation"

#: Wording of notices and licence texts that need not name the licence. Columns: label, a word that every match has, wording.
#: Where one wording goes on from another, the longer match counts.
NOTICES = [
    ("mit", "hereby", _MIT),
    ("mit-0", "hereby", f"{_MIT} {_MIT_RIGHTS} the software is provided"),
    ("ncsa", "hereby", f"{_MIT} the software to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("x11", "advertising", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "hereby", f"{_GRANTED} the font software"),
    ("unicode-dfs-2016", "hereby", f"{_GRANTED} the unicode data files"),
    ("unicode-3.0", "hereby", f"{_GRANTED} data files and any associated documentation"),
    ("upl-1.0", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "hereby", f"{_ANY_USE}(?: provided that the above copyright notice and this permission notice appear in all copies)?"),
    ("0bsd", "hereby", f"{_ANY_USE} the software is provided"),
    ("hpnd", "hereby", f"{_WITH_MANUAL}(?: and)? without fee is hereby granted"),
    ("postgresql", "hereby", f"{_WITH_MANUAL} without fee and without a written agreement is hereby granted"),
    ("zlib", "permission", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("blueoak-1.0.0", "permission", "this license gives everyone as much permission to work with this software as possible"),
    ("fsful", "permission", "the free software foundation gives unlimited permission to copy distribute and modify it"),
    ("fsfullr", "permission", "the free software foundation gives unlimited permission to copy and or distribute it with or without modifications"),
    ("fsfap", "royalty", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("bsd", "redistribution", _BSD),
    ("bsd-1-clause", "redistribution", f"{_BSD}{_SOURCE} this software is provided"),
    ("bsd-2-clause", "redistribution", f"{_BSD}{_SOURCE}{_BINARY} this software is provided"),
    ("bsd-3-clause", "redistribution", f"{_BSD}{_SOURCE}{_BINARY}(?: 3| c)? (?:neither )?the names? of"),
    ("bsd-4-clause", "redistribution", f"{_BSD}{_SOURCE}{_BINARY}(?: 3| c)? all advertising materials mentioning features or use of this software"),
    ("apache-1.1", "redistribution", f"{_BSD}{_SOURCE}{_BINARY}(?: 3)? the end user documentation included with the redistribution"),
    ("apache-2.0", "apache", "you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("gpl", "gnu", f"{_GNU} general public license(?: {_ISSUED})?"),
    ("gpl-1.0", "gnu", f"{_GNU} general public license (?:{_ISSUED} (?:either )?V?1|V?1 {_ISSUED})"),
    ("gpl-2.0", "gnu", f"{_GNU} general public license (?:{_ISSUED} (?:either )?V?2|V?2 {_ISSUED})"),
    ("gpl-3.0", "gnu", f"{_GNU} general public license (?:{_ISSUED} (?:either )?V?3|V?3 {_ISSUED})"),
    ("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "gnu", f"{_GNU} (?:lesser|library) general public license(?: {_ISSUED})?"),
    ("lgpl-2.0", "gnu", f"{_GNU} (?:lesser|library) general public license (?:{_ISSUED} (?:either )?V?2|V?2 {_ISSUED})"),
    ("lgpl-2.1", "gnu", f"{_GNU} lesser general public license (?:{_ISSUED} (?:either )?V?2 1|V?2 1 {_ISSUED})"),
    ("lgpl-3.0", "gnu", f"{_GNU} lesser general public license (?:{_ISSUED} (?:either )?V?3|V?3 {_ISSUED})"),
    ("agpl-3.0", "gnu", f"{_GNU} affero general public license(?: {_ISSUED}(?: (?:either )?V?3)?)?"),
    ("artistic-1.0", "artistic", "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer in return"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighboring rights"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("psf-2.0", "psf", "psf is making python available to licensee"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
]

#: What stands before a name where a text grants that licence.
GRANT = "(?:licensed|released|distributed|published|available|provided|covered|shared|dual licensed) (?:under|by) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?"
TAG = "spdx license identifier "
VERSION = "(?:version |v(?: )?)?"

#: The confidence that a rule's kind gives, by priority.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7}


class Rule(NamedTuple):
    """A signature: the smaller the priority, the more it counts."""

    rule: int
    label: str
    priority: int
    keyword: str
    pattern: str


def rules() -> list[Rule]:
    """Three rules for each licence, in order: its identifier tag, a grant by name, and its name alone; then one for each notice."""
    found: list[Rule] = []
    for label, keyword, name, identifier in LICENSES:
        name = name.replace("V?", VERSION)
        for priority, key, pattern in ((1, "spdx", TAG + identifier), (2, keyword, GRANT + name), (3, keyword, name)):
            found.append(Rule(len(found), label, priority, key, pattern))
    for label, keyword, wording in NOTICES:
        found.append(Rule(len(found), label, 2, keyword, wording.replace("V?", VERSION)))
    return found
