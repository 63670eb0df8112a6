"""Signature rules for software and content licenses, most specific first.

Each entry is (label, keyword, signature). A signature is a regular expression
over lower-cased text in which a blank stands for any run of characters between
two words, so line breaks, punctuation and comment marks do not matter. The
keyword is a literal part of every text that the signature can match. Labels
follow the SPDX license list in lower case.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature; ``pinned`` detections are reported even inside a stronger one."""

    label: str
    keyword: str
    signature: str
    weight: float
    pinned: bool = False


# Short phrases that name a license family.
FAMILY_PHRASES = (
    ("gpl", "license", "gnu general public license"),
    ("apache", "license", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

# Sentences of license texts and of the notices that authors copy into files.
TEXTS = (
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0"),
    ("apache-2.0", "apache", r"apache license version 2 0 january 2004"),
    ("apache-2.0", "apache", r"www apache org licenses license 2 0(?: txt| html)?"),
    ("apache-1.1", "apache", r"apache software license version 1 1"),
    ("apache-1.0", "apache", r"this product includes software developed by the apache group"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "mit", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit licen[cs]e"),
    ("mit", "expat", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?expat licen[cs]e"),
    ("mit", "opensource", r"(?:www )?opensource org licenses mit(?: license)?(?: php| html)?"),
    ("mit-0", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software(?: \w+){1,40} without restriction(?: \w+){1,30} to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:the )?(?:\w+ ){1,12}nor the names of (?:its|their|any) (?:contributors|\w+) may be used to endorse or promote products"),
    ("bsd-3-clause", "opensource", r"(?:www )?opensource org licenses bsd 3 clause"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-2-clause", "opensource", r"(?:www )?opensource org licenses bsd 2 clause"),
    ("agpl-3.0-or-later", "affero", r"gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3.0", "affero", r"gnu affero general public license(?: version 3| v3)"),
    ("agpl-3.0", "agpl", r"www gnu org licenses agpl(?: 3 0)?(?: html| txt)?"),
    ("agpl-1.0", "affero", r"affero general public license version 1"),
    ("lgpl-3.0-or-later", "lesser", r"gnu lesser general public license as published by the free software foundation either version 3(?: 0)? of the license or at your option any later version"),
    ("lgpl-2.1-or-later", "lesser", r"gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-2.0-or-later", "library", r"gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license(?: version 3| v3)"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license(?: version 2 1| v2 1)"),
    ("lgpl-2.0", "library", r"gnu library general public license(?: version 2| v2)"),
    ("lgpl", "lgpl", r"www gnu org (?:copyleft|licenses) lgpl(?: [23] [01])?(?: html| txt)?"),
    ("gpl-3.0-or-later", "general", r"gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2.0-or-later", "general", r"gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-1.0-or-later", "general", r"gnu general public license as published by the free software foundation either version 1 or at your option any later version"),
    ("gpl-2.0-only", "general", r"gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3.0-only", "general", r"gnu general public license version 3 as published by the free software foundation"),
    ("gpl-3.0", "general", r"gnu general public license(?: version 3| v3)(?: 29 june 2007)?"),
    ("gpl-2.0", "general", r"gnu general public license(?: version 2| v2)(?: june 1991)?"),
    ("gpl-1.0", "general", r"gnu general public license(?: version 1| v1)(?: february 1989)?"),
    ("gpl", "gpl", r"www gnu org (?:copyleft|licenses) gpl(?: [123] 0)?(?: html| txt)?"),
    ("gfdl-1.3", "documentation", r"gnu free documentation license version 1 3"),
    ("gfdl-1.2", "documentation", r"gnu free documentation license version 1 2"),
    ("gfdl-1.1", "documentation", r"gnu free documentation license version 1 1"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla", r"(?:www )?mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla", r"subject to the mozilla public license version 1 1"),
    ("mpl-1.0", "mozilla", r"subject to the mozilla public license version 1 0"),
    ("epl-2.0", "eclipse", r"(?:terms of the )?eclipse public license (?:v|version )?2 0"),
    ("epl-1.0", "eclipse", r"(?:terms of the )?eclipse public license (?:v|version )?1 0"),
    ("cddl-1.1", "common development", r"common development and distribution license(?: cddl)? version 1 1"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: cddl)? version 1 0"),
    ("cpl-1.0", "common public", r"common public license(?: version| v)? 1 0"),
    ("ipl-1.0", "ibm", r"ibm public license(?: version| v)? 1 0"),
    ("ms-pl", "microsoft", r"microsoft public license(?: ms pl)?"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license(?: ms rl)?"),
    ("artistic-2.0", "artistic", r"(?:the )?artistic license (?:version )?2 0"),
    ("artistic-1.0", "artistic", r"(?:the )?artistic license(?: version)? 1 0"),
    ("bsl-1.0", "boost", r"boost software license version 1 0"),
    ("bsl-1.0", "boost", r"www boost org license 1 0 txt"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("libpng", "libpng", r"this code is released under the libpng license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want to public", r"do what the \w+ you want to public license"),
    ("cc0-1.0", "cc0", r"cc0 1 0 universal(?: public domain dedication)?"),
    ("cc0-1.0", "publicdomain", r"creativecommons org publicdomain zero 1 0"),
    ("ofl-1.1", "sil open", r"sil open font license version 1 1"),
    ("ofl-1.0", "sil open", r"sil open font license version 1 0"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: eupl)?(?: version| v)? ?1 2"),
    ("eupl-1.1", "european", r"european union public licen[cs]e(?: eupl)?(?: version| v)? ?1 1"),
    ("osl-3.0", "open software", r"open software license version 3 0"),
    ("python-2.0", "python", r"python software foundation license(?: agreement for python| version 2)?"),
    ("python-2.0", "psf", r"psf license(?: agreement for python| version 2)?"),
    ("postgresql", "paragraphs", r"this paragraph and the following two paragraphs appear in all copies"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", "cryptographic", r"this product includes cryptographic software written by eric young"),
    ("curl", "shall not be used in advertising", r"the name of a copyright holder shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("x11", "consortium", r"the name of the x consortium shall not be used in advertising"),
    ("ncsa", "illinois", r"university of illinois ncsa open source license"),
    ("w3c", "w3c", r"w3c software notice and license"),
    ("unicode-3.0", "unicode", r"unicode license (?:agreement data files and software|v3)"),
    ("php-3.01", "php", r"the php license version 3 01"),
    ("ruby", "ruby", r"same terms as ruby(?: itself)?"),
    ("perl", "perl", r"under the same terms as perl(?: itself)?"),
    ("vim", "vim", r"vim license"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: odbl)?(?: v| version)?(?: ?1 0)?"),
    ("odc-by-1.0", "attribution", r"open data commons attribution license(?: odc by)?(?: v1 0)?"),
    ("pddl-1.0", "public domain", r"open data commons public domain dedication and licen[cs]e"),
    ("cdla-permissive-2.0", "community data", r"community data license agreement permissive version 2 0"),
    ("cdla-sharing-1.0", "community data", r"community data license agreement sharing version 1 0"),
    ("sspl-1.0", "server side", r"server side public license(?: version 1| v1)?"),
    ("busl-1.1", "business source", r"business source license 1 1"),
    ("elastic-2.0", "elastic", r"elastic license (?:v2|2 0)"),
    ("polyform-noncommercial-1.0.0", "polyform", r"polyform noncommercial license 1 0 0"),
    ("openrail", "rail", r"(?:bigscience |creativeml )?open ?rail(?: m)? license"),
    ("mulan-psl-2.0", "mulan", r"mulan psl v2"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: upl)?(?: version| v)? ?1 0"),
    ("afl-3.0", "academic", r"academic free license(?: version| v)? ?3 0"),
    ("ecl-2.0", "educational", r"educational community license version 2 0"),
    ("cecill-2.1", "cecill", r"cecill(?: free software license agreement)?(?: version| v)? 2 1"),
    ("qpl-1.0", "q public", r"q public license version 1 0"),
    ("zpl-2.1", "zope", r"zope public license(?: zpl)? version 2 1"),
    ("ogl-uk-3.0", "government", r"open government licen[cs]e v3 0"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|hereby put) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "reproduc", r"may not be reproduced (?:\w+ ){0,12}without (?:the )?(?:prior |express )*written (?:permission|consent)"),
)

# Creative Commons: one name, one abbreviation and one address for each mix of terms.
CC_TERMS = {
    "by": r"attribution",
    "by-sa": r"attribution share ?alike",
    "by-nd": r"attribution no ?deriv(?:atives|s)",
    "by-nc": r"attribution non ?commercial",
    "by-nc-sa": r"attribution non ?commercial share ?alike",
    "by-nc-nd": r"attribution non ?commercial no ?deriv(?:atives|s)",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def creative_commons_rules() -> list[Rule]:
    """Rules for every mix of terms and version, longer mixes first."""
    rules = []
    for terms, name in sorted(CC_TERMS.items(), key=lambda item: -len(item[0])):
        words = terms.replace("-", " ")
        for version in CC_VERSIONS:
            label, number = f"cc-{terms}-{version}", version.replace(".", " ")
            rules.append(Rule(label, "creativecommons", f"creativecommons org licenses {words} {number}", 0.95))
            rules.append(Rule(label, "creative commons", f"creative commons {name} {number}", 0.95))
            rules.append(Rule(label, "cc", f"cc {words} {number}", 0.9))
        rules.append(Rule(f"cc-{terms}", "creative commons", f"creative commons {name}", 0.8))
        if terms != "by":  # the family phrase covers it
            rules.append(Rule(f"cc-{terms}", "cc", f"cc {words}", 0.8))
    return rules


def spdx_rules(labels: list[str]) -> list[Rule]:
    """One rule per label for the machine-readable tag that source files carry."""
    return [Rule(label, "spdx", "spdx license identifier " + " ".join(label.replace(".", "-").split("-")), 1.0)
            for label in sorted(labels, key=lambda label: (-len(label), label))]


def default_rules() -> list[Rule]:
    """All rules in order of priority: tags, license texts, Creative Commons, family phrases."""
    texts = [Rule(label, keyword, signature, 0.9) for label, keyword, signature in TEXTS]
    commons = creative_commons_rules()
    labels = list(dict.fromkeys(rule.label for rule in texts + commons))
    families = [Rule(label, keyword, phrase, 0.7, pinned=True) for label, keyword, phrase in FAMILY_PHRASES]
    return spdx_rules(labels) + texts + commons + families
