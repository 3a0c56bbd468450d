"""Licence signatures as patterns over lower-case words joined by single spaces.

Each licence has a label, a keyword that every form of its name contains, a
pattern of its name, one of its SPDX identifier and one of its address (or
None). ``rules()`` crosses them with the ways in which texts cite a licence.
"""

from __future__ import annotations

from typing import NamedTuple

L = "licen[sc]e"
V = "(?: (?:version|v))?"

#: label, keyword, name, SPDX identifier, address
LICENCES = [
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause|0bsd)(?: {L})", "0bsd", "opensource org licenses 0bsd"),
    ("afl-3.0", "afl", f"afl{V} v?3 0 {L}", "afl 3 0", "opensource org licenses afl 3 0"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public {L}(?:{V} v?3(?: 0)?)?(?: or (?:any )?later(?: version)?)?", None, None),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl(?:v3|{V} v?3(?: 0)?)?", "agpl 3 0(?: only| or later)?", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", f"apache(?: software)? {L}{V} v?1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", f"apache(?: software)? {L}(?:{V} v?2(?: 0)?)?", "apache 2 0", "apache org licenses license 2 0"),
    ("artistic-1.0", "artistic", f"artistic {L}(?:{V} v?1(?: 0)?)?", "artistic 1 0(?: perl)?", "opensource org licenses artistic 1 0"),
    ("artistic-2.0", "artistic", f"artistic {L}{V} v?2(?: 0)?", "artistic 2 0", "opensource org licenses artistic 2 0"),
    ("blueoak-1.0.0", "oak", f"blue oak model {L}(?:{V} v?1(?: 0 0)?)?", "blueoak 1 0 0", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "bsd", f"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd) {L}", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", f"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd) {L}", "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", f"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd) {L}", "bsd 4 clause", None),
    ("bsd", "bsd", f"bsd(?: style)? {L}", None, "opensource org licenses bsd license(?: php)?"),
    ("bsl-1.0", "boost", f"boost(?: software)? {L}(?:{V} v?1(?: 0)?)?", "bsl 1 0", "boost org license 1 0(?: txt)?"),
    ("busl-1.1", "business", f"business source {L}(?:{V} v?1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("cc0-1.0", "cc0", f"(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: {L}| public domain dedication)", "cc0 1 0", None),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?", None, None),
    ("cc-by", "commons", f"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: {L})?", None, None),
    ("cc-by-nc", "noncommercial", f"creative commons attribution noncommercial(?: [1-4] [05])?(?: international| unported)?(?: {L})?", "cc by nc [1-4] [05]", "creativecommons org licenses by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "noderivatives", f"creative commons attribution noncommercial noderivatives(?: [1-4] [05])?(?: international)?(?: {L})?", "cc by nc nd [1-4] [05]", "creativecommons org licenses by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "noncommercial", f"creative commons attribution noncommercial sharealike(?: [1-4] [05])?(?: international)?(?: {L})?", "cc by nc sa [1-4] [05]", "creativecommons org licenses by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "noderivatives", f"creative commons attribution noderivatives(?: [1-4] [05])?(?: international)?(?: {L})?", "cc by nd [1-4] [05]", "creativecommons org licenses by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", f"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: {L})?", "cc by sa [1-4] [05]", None),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa(?: [1-4] [05])?", None, None),
    ("cc-by", "creativecommons", "creativecommons org licenses by(?: [1-4] [05])?", None, None),
    ("cc-by", "cc", f"cc by(?: [1-4] [05])? {L}", "cc by [1-4] [05]", None),
    ("cddl-1.0", "cddl", f"cddl(?:{V} v?1(?: 0)?)?(?: {L})", "cddl 1 0", "opensource org licenses cddl 1 0"),
    ("cddl-1.0", "distribution", f"common development and distribution {L}(?:{V} v?1(?: 0)?)?", None, None),
    ("cecill", "cecill", f"cecill(?: free software)? {L}(?: agreement)?(?:{V} v?2(?: [01])?)?", "cecill [12] [01]", "cecill info licences(?: licence cecill v2(?: [01])? (?:en|fr))?"),
    ("cpal-1.0", "attribution", f"common public attribution {L}(?:{V} v?1(?: 0)?)?", "cpal 1 0", "opensource org licenses cpal 1 0"),
    ("cpl-1.0", "common", f"common public {L}(?:{V} v?1(?: 0)?)?", "cpl 1 0", "opensource org licenses cpl1 0"),
    ("ecl-2.0", "educational", f"educational community {L}(?:{V} v?2(?: 0)?)?", "ecl 2 0", "opensource org licenses ecl 2 0"),
    ("efl-2.0", "eiffel", f"eiffel forum {L}(?:{V} v?2(?: 0)?)?", "efl 2 0", "opensource org licenses efl 2 0"),
    ("elastic-2.0", "elastic", f"elastic {L}(?:{V} v?2(?: 0)?)?", "elastic 2 0", "elastic co licensing elastic license"),
    ("epl-1.0", "eclipse", f"eclipse public {L}(?:{V} v?1(?: 0)?)?", "epl 1 0", "eclipse org legal epl v10(?: html)?"),
    ("epl-2.0", "eclipse", f"eclipse public {L}{V} v?2(?: 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    ("eupl-1.2", "european", f"european union public {L}(?:{V} v?1(?: [12])?)?", "eupl 1 [12]", None),
    ("eupl-1.2", "eupl", f"eupl(?:{V} v?1 [12])?(?: {L})", None, "opensource org licenses eupl 1 [12]"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {L}(?:{V} v?1(?: [123])?)?", "gfdl 1 [123](?: only| or later)?", "gnu org licenses fdl(?: 1 [123])?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl(?:v2|{V} v?2(?: 0)?)", "gpl 2 0(?: only| or later)?", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-2.0", "general", f"(?:gnu )?general public {L}{V} v?2(?: 0)?", None, None),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl(?:v3|{V} v?3(?: 0)?)", "gpl 3 0(?: only| or later)?", "gnu org licenses gpl(?: 3 0)?"),
    ("gpl-3.0", "general", f"(?:gnu )?general public {L}{V} v?3(?: 0)?", None, None),
    ("gpl", "gpl", "(?:gnu )?gpl", None, None),
    ("gpl", "general", f"(?:gnu )?general public {L}(?: as published by the free software foundation)?", None, None),
    ("hpnd", "historical", f"historical permission notice and disclaimer(?: {L})", "hpnd", "opensource org licenses hpnd"),
    ("ipl-1.0", "ibm", f"ibm public {L}(?:{V} v?1(?: 0)?)?", "ipl 1 0", "opensource org licenses ipl 1 0"),
    ("isc", "isc", f"isc {L}", "isc", "opensource org licenses isc(?: license txt)?"),
    ("isc", "consortium", f"internet systems consortium {L}", None, None),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public {L}(?:{V} v?2(?: 1)?)?", None, None),
    ("lgpl-2.0", "library", f"(?:gnu )?library general public {L}(?:{V} v?2(?: 0)?)?", "lgpl 2 0(?: only| or later)?", None),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl(?:v2 1|{V} v?2(?: 1)?)?", "lgpl 2 1(?: only| or later)?", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser general public {L}{V} v?3(?: 0)?", None, None),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl(?:v3|{V} v?3(?: 0)?)", "lgpl 3 0(?: only| or later)?", "gnu org licenses lgpl(?: 3 0)?"),
    ("lppl-1.3c", "latex", f"latex project public {L}(?:{V} v?1 3[ac]?)?", "lppl 1 3c", "latex project org lppl(?: txt)?"),
    ("mit", "mit", f"mit {L}", "mit", "opensource org licenses mit(?: license(?: php)?)?"),
    ("mit", "expat", f"expat {L}", None, None),
    ("mit", "x11", f"x11 {L}", None, None),
    ("mit-0", "attribution", f"mit no attribution(?: {L})", "mit 0", "opensource org licenses mit 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {L}{V} v?1 [01]", "mpl 1 [01]", "mozilla org mpl mpl 1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {L}(?:{V} v?2(?: 0)?)?", None, "mozilla org mpl 2 0"),
    ("mpl-2.0", "mpl", f"mpl{V} v?2(?: 0)? {L}", "mpl 2 0", None),
    ("ms-pl", "microsoft", f"microsoft public {L}", "ms pl", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {L}", "ms rl", "opensource org licenses ms rl"),
    ("mulanpsl-2.0", "mulan", f"mulan(?: permissive software| psl)(?: {L})?(?:{V} ?2)?", "mulanpsl 2 0", "license coscl org cn mulanpsl2"),
    ("ncsa", "illinois", f"(?:university of )?illinois(?: ncsa)? open source {L}", "ncsa", "opensource org licenses ncsa"),
    ("odbl-1.0", "odbl", f"odbl(?: 1 0)? {L}", "odbl 1 0", "opendatacommons org licenses odbl(?: 1 0)?"),
    ("odbl-1.0", "database", f"(?:odc )?open database {L}(?:{V} v?1(?: 0)?)?", None, None),
    ("ofl-1.1", "font", f"(?:sil )?open font {L}(?:{V} v?1(?: 1)?)?", "ofl 1 1", "scripts sil org ofl"),
    ("osl-3.0", "open", f"open software {L}(?:{V} v?3(?: 0)?)?", "osl 3 0", "opensource org licenses osl 3 0"),
    ("php-3.01", "php", f"php {L}(?:{V} v?3(?: 01)?)?", "php 3 01", "php net license 3 01(?: txt)?"),
    ("postgresql", "postgresql", f"postgresql {L}", "postgresql", "opensource org licenses postgresql"),
    ("proprietary", "proprietary", f"proprietary(?: software)? {L}(?: agreement)?", None, None),
    ("psf-2.0", "python", f"python(?: software foundation)? {L}(?:{V} v?2)?", "(?:psf|python) 2 0", "docs python org 3 license"),
    ("psf-2.0", "psf", f"psf {L}(?:{V} v?2)?", None, None),
    ("public-domain", "domain", f"(?:released|dedicated|placed|is) (?:in|to|into) the public domain", None, None),
    ("qpl-1.0", "public", f"q public {L}(?:{V} v?1(?: 0)?)?", "qpl 1 0", "opensource org licenses qpl 1 0"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {L}(?:{V} v?1(?: 5)?)?", "rpl 1 5", "opensource org licenses rpl 1 5"),
    ("ruby", "ruby", f"ruby {L}", "ruby", "ruby lang org en about license(?: txt)?"),
    ("sspl-1.0", "server", f"server side public {L}(?:{V} v?1(?: 0)?)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("unlicense", "unlicense", "unlicense", "unlicense", "unlicense org"),
    ("upl-1.0", "universal", f"universal permissive {L}(?:{V} v?1(?: 0)?)?", "upl 1 0", "opensource org licenses upl"),
    ("vim", "vim", f"vim {L}", "vim", None),
    ("w3c", "w3c", f"w3c(?: software(?: notice and)?)? {L}", "w3c", "w3 org consortium legal copyright software"),
    ("wtfpl", "wtfpl", f"wtfpl(?:{V} v?2)?(?: {L})?", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", f"zlib(?: libpng)? {L}", "zlib", "opensource org licenses zlib"),
    ("zpl-2.1", "zope", f"zope public {L}(?:{V} v?2(?: 1)?)?", "zpl 2 1", "opensource org licenses zpl 2 1"),
]

#: How the licences' own texts begin: label, keyword, pattern.
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "arising from the use of this software", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
]

#: Identifiers that are also ordinary words. After "license" they count only where a notice ends.
ORDINARY = ("mit", "ruby", "vim")
ENDING = "(?= $| (?:copyright|version|authors?|homepage|see) )"

#: Every signature holds one of these; a text without any of them cites no licence.
MARKERS = ("licens", "licenc", "spdx", "gpl", "wtfpl", "public domain", "publicdomain", "creative commons", "permission notice",
           "hereby granted", "source and binary forms", "arising from the use of this software", "mulan", "mariadb com", "eclipse org", "mozilla org", "sil org", "boost org", "w3 org", "latex project org", "php net")


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def rules() -> list[Rule]:
    """All signatures, the most telling way to cite a licence first."""
    granted = "(?:(?:re ?)?licen[sc]ed|released|distributed|available|published|provided|covered|use|copy)(?: to you)?"
    grant, under = (f"{granted} {by}(?: the)?(?: terms of)?(?: the)?" for by in ("(?:under|by)", "under"))
    found = [Rule(label, keyword, pattern, 1, 0.95) for label, keyword, pattern in TEXTS]
    for label, keyword, name, spdx, address in LICENCES:
        if spdx:
            found.append(Rule(label, "spdx", f"spdx license identifier {spdx}", 1, 1.0))
            # Further licences of an expression such as "MIT OR Apache-2.0".
            joined = f"(?:or|and) {spdx}"
            found.append(Rule(label, "spdx", f"{joined}(?<=spdx license identifier .{{2,60}}{joined})", 1, 1.0))
            found.append(Rule(label, "license", f"license(?: expression)? {spdx}{ENDING if spdx in ORDINARY else ''}", 4, 0.7))
            first = spdx.split(" ")[0]
            found.append(Rule(label, first if first.isalnum() else "under", f"{under} {spdx}", 2, 0.9))
        found.append(Rule(label, keyword, f"{grant} {name}", 2, 0.95))
        if address:
            found.append(Rule(label, address.split(" ")[0], f"(?:https? )?(?:www )?{address}", 3, 0.9))
        found.append(Rule(label, keyword, name, 4, 0.8))
    return found
