"""Detection rules for common licenses, as (label, keywords, pattern), highest priority first.

Patterns run on normalized text: lowercase words separated by single spaces, so "CC-BY 4.0" becomes
"cc by 4 0". They match whole words, and every match must contain one of the rule's keywords.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Unlabeled rules report no license and only suppress overlapping matches."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    score: float


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)"
_GPL = f"(?:gnu )?general public {_LICENSE}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}(?: agpl)?"
_FSF = "as published by the free software foundation"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"
_FAMILY = (
    r"(?:mit|bsd|apache|[al]?gpl|gnu(?: \S+)? general public|cc by(?: nc| sa| nd){0,2})"
)

# Literal phrases for the four most common license families.
BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

# Phrases that mention a license without granting it.
_NEGATION_RULES = (
    (
        None,
        "under",
        f"not (?:{_LICENSE}d|released|distributed) under (?:the )?{_FAMILY}(?: {_LICENSE})?",
    ),
    (
        None,
        "covered governed",
        f"not (?:covered|governed) by (?:the )?{_FAMILY}(?: {_LICENSE})?",
    ),
    (
        None,
        "longer",
        f"no longer (?:{_LICENSE}d |available )?under (?:the )?{_FAMILY}(?: {_LICENSE})?",
    ),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:the )?{_FAMILY}(?: {_LICENSE})?",
    ),
    (None, "unlike", f"unlike (?:the )?{_FAMILY}(?: {_LICENSE})?"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (None, "cc", "cc by (?:e ?mail|default|mistake|accident)"),
)

# Machine-readable SPDX tags.
_SPDX_TAG = "spdx license identifier"
_SPDX_RULES = (
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("apache-1.1", "spdx", f"{_SPDX_TAG} apache 1 1"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX_TAG} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX_TAG} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX_TAG} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX_TAG} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX_TAG} agpl 3 0 or later"),
    ("0bsd", "spdx", f"{_SPDX_TAG} 0bsd"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX_TAG} bsd 4 clause"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    ("epl-1.0", "spdx", f"{_SPDX_TAG} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX_TAG} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("cc0-1.0", "spdx", f"{_SPDX_TAG} cc0 1 0"),
    ("proprietary", "spdx", f"{_SPDX_TAG} (?:unlicensed|licenseref proprietary)"),
)

# Excerpts from license texts and their standard notices.
_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    ("x11", "consortium", "name of the x consortium shall not be used in advertising"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("bsl-1.0", "executable", "solely in the form of machine executable object code"),
    (
        "ofl-1.1",
        "font",
        r"permission is hereby granted(?: \S+){9} of the font software",
    ),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of(?: \S+){1,16} may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "apache",
        f"{_LICENSE}d to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("gpl-2.0", "foundation", f"{_GPL} (?:version 2 {_FSF}|{_FSF} version 2)"),
    ("gpl-3.0", "foundation", f"{_GPL} (?:version 3 {_FSF}|{_FSF} version 3)"),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{_GPL} {_FSF} either version 2(?: of the {_LICENSE})? {_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{_GPL} {_FSF} either version 3(?: of the {_LICENSE})? {_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "foundation",
        f"{_LGPL} {_FSF} either version 2 1 of the {_LICENSE} {_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "foundation",
        f"{_LGPL} {_FSF} either version 3 of the {_LICENSE} {_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_FSF} either version 3 of the {_LICENSE} {_LATER}",
    ),
    (
        "gpl-2.0",
        "freedom",
        f"the {_LICENSE}s for most software are designed to take away your freedom",
    ),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft {_LICENSE} for software"),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft {_LICENSE} for software"),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        f"{_LGPL} incorporates the terms and conditions of version 3",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "classpath-exception",
        "independent",
        "to link this library with independent modules",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"source code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("artistic", "perl", r"under the same terms as (?:the )?perl(?: \S+){0,4} itself"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available"),
    ("psf-2.0", "psf", "agreement is between the python software foundation psf"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("busl-1.1", "grant", "additional use grant"),
    (
        "elastic-2.0",
        "hosted",
        "not provide the software to third parties as a hosted or managed",
    ),
    ("proprietary", "copying", "unauthori[sz]ed copying of this file via any medium"),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# Canonical license URLs.
_URL_RULES = (
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
)

# License names with a version or variant.
_VERSION_RULES = (
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:{_LICENSE} {_VERSION_PREFIX}2|{_VERSION_PREFIX}2 {_LICENSE})",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gpl-1.0", "general gpl", f"(?:{_GPL}|gpl) {_VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-2.0",
        "general gpl gplv2 gpl2",
        f"(?:{_GPL}|gpl) {_VERSION_PREFIX}2(?: 0)?|gplv?2",
    ),
    (
        "gpl-3.0",
        "general gpl gplv3 gpl3",
        f"(?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?|gplv?3",
    ),
    (
        "gpl-2.0-or-later",
        "general gpl gplv2",
        f"(?:(?:{_GPL}|gpl) {_VERSION_PREFIX}2(?: 0)?|gplv2) {_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general gpl gplv3",
        f"(?:(?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?|gplv3) {_LATER}",
    ),
    (
        "lgpl-2.0",
        "general lgpl lgplv2",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}2(?: 0)?|lgplv2",
    ),
    (
        "lgpl-2.1",
        "general lgpl lgplv2",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}2 1|lgplv2 1",
    ),
    (
        "lgpl-3.0",
        "general lgpl lgplv3",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}3(?: 0)?|lgplv3",
    ),
    (
        "lgpl-2.0-or-later",
        "general lgpl",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}2(?: 0)? {_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "general lgpl",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}2 1 {_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "general lgpl",
        f"(?:{_LGPL}|lgpl) {_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:{_AGPL}|agpl) {_VERSION_PREFIX}3(?: 0)?|agplv3",
    ),
    (
        "agpl-3.0-or-later",
        "affero agpl",
        f"(?:{_AGPL}|agpl) {_VERSION_PREFIX}3(?: 0)? {_LATER}",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("mit-0", "license licence", f"mit (?:no attribution|0) {_LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:bsd 4 clause|4 clause bsd|original bsd) {_LICENSE}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE}(?: afl)? {_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE}(?: osl)? {_VERSION_PREFIX}3 0"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by", "attribution", f"{_CC}|attribution [34] 0 (?:international|unported)"),
    ("cc-by-sa", "attribution", f"(?:{_CC}|attribution) {_SA}"),
    ("cc-by-nd", "attribution", f"(?:{_CC}|attribution) {_ND}"),
    ("cc-by-nc", "attribution", f"(?:{_CC}|attribution) {_NC}"),
    ("cc-by-nc-sa", "attribution", f"(?:{_CC}|attribution) {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:{_CC}|attribution) {_NC} {_ND}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "partage", f"(?:{_CC}|attribution) partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC}|attribution) pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc0-1.0", "cc0 commons", "cc0 1 0|creative commons (?:zero|cc0)"),
)

# License names without a version.
_NAME_RULES = (
    *BASE_PHRASES,
    ("mit", "licence licensed style", f"mit (?:licence|licensed|style {_LICENSE})"),
    (
        "mit",
        "license licence licencia lizenz",
        f"(?:{_LICENSE}|licencia) mit|der mit lizenz",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", f"apache (?:licence|{_LICENSE}d|software {_LICENSE})"),
    ("gpl", "general gpl", f"{_GPL}|gnu gpl|gpl {_LICENSE}d?"),
    ("lgpl", "general lgpl", f"{_LGPL}|gnu lgpl|lgpl {_LICENSE}d?"),
    ("agpl", "affero agpl", f"{_AGPL}|gnu agpl|agpl {_LICENSE}d?"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|perimeter)",
    ),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("openrail", "openrail rail", f"open ?rail(?: m)? {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \S+ is in the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

# Low-confidence mentions that warrant review.
_MENTION_RULES = (
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("cc0-1.0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain gemeinfrei", "public domain|gemeinfrei"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
)

# (rules, priority, score) for each tier.
_RULE_TIERS = (
    (_NEGATION_RULES, 70, 0.0),
    (_SPDX_RULES, 60, 1.0),
    (_TEXT_RULES, 50, 0.95),
    (_URL_RULES, 40, 0.9),
    (_VERSION_RULES, 30, 0.85),
    (_NAME_RULES, 20, 0.7),
    (_MENTION_RULES, 10, 0.3),
)
RULES = tuple(
    Rule(*rule, priority, score)
    for rules, priority, score in _RULE_TIERS
    for rule in rules
)
