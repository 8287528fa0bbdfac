"""Regex rules for detecting well-known licenses.

Patterns match whole words in normalized text: lowercase words separated by single spaces. For
example, "CC BY-NC 4.0" becomes ``cc by nc 4 0``, and punctuation in URLs is handled the same way.
Keywords act as a prefilter, so every match of a rule must contain one of its keywords.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Unlabeled rules emit nothing and only suppress other matches."""

    label: str | None
    priority: int
    keywords: str
    pattern: str
    is_base: bool = False


# Rule priorities, also used as confidence percentages. In order: negation or false positive, SPDX
# tag, license text, license URL, grant statement or full name, abbreviation, and weak indicator.
DENIAL = 100
TAG = 99
WORDING = 95
ADDRESS = 90
NAME = 85
SHORT = 70
HINT = 40

LICENSE = "licen[cs]e"
LICENSE_KEYWORDS = "license licence"
V = "(?:version |ver |v ?)?"
JOINED_VERSION_PREFIX = f"(?:v?| {V})"
SPDX = "spdx license identifier"
OSI = "opensource org licenses?"
GRANTED = "(?:licen[cs]ed|released|distributed|published|available)"
GRANTED_UNDER = f"{GRANTED} under (?:the terms of )?(?:the |an? )?"
PUBLIC = f"public {LICENSE}"
GPL = f"general {PUBLIC}"
FSF = "(?:as published by the free software foundation (?:either )?)?"
GNU = "gnu org licenses (?:old licenses )?"
CC = "creative commons attribution"
CC_SITE = "creativecommons org licenses"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
BSD_FORMS = "redistribution and use in source and binary forms"
BSD_START = f"{BSD_FORMS} with or without modifications? (?:are|is)"
MIT_START = "permission is hereby granted free of charge to any person"
ISC_START = (
    "distribute this software for any purpose with or without fee is hereby granted"
)
BSD_TWO_END = r"provided with the distribution th(?:is|e) (?:\S+ ){1,3}is provided"
ANY_PURPOSE = "this software and its documentation for any purpose"
NO_FEE = "(?:(?:and )?without fee is hereby granted|is hereby granted without fee)"
LEGAL_CODE = "creative commons legal code attribution"

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

SIGNATURES = {
    None: [
        (
            DENIAL,
            "under",
            rf"(?:not|never|no longer) {GRANTED_UNDER}(?:\S+ ){{0,5}}?{LICENSE}(?: {V}\d+)*",
        ),
        (
            DENIAL,
            "under",
            rf"(?:not|never|no longer) {GRANTED_UNDER}(?:gnu )?[al]?gpl{JOINED_VERSION_PREFIX}\d*",
        ),
        (
            DENIAL,
            "under",
            f"(?:not|never|no longer) {GRANTED_UNDER}cc by(?: nc| sa| nd)*",
        ),
        (
            DENIAL,
            "under",
            rf"(?:not|never|no longer) {GRANTED_UNDER}(?:mit|bsd|apache(?: {V}\d)?)",
        ),
        (DENIAL, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
        (DENIAL, "plate plates", f"mit {LICENSE} plates?"),
        (DENIAL, "domain", "public domain (?:names?|registry|suffix)"),
        (DENIAL, "compatible incompatible", "[al]?gpl (?:in)?compatible"),
        (
            DENIAL,
            "compatible incompatible",
            f"(?:in)?compatible with the (?:gnu )?(?:gpl|{GPL})",
        ),
        (DENIAL, "instead", f"the gnu (?:lesser|library) {GPL} instead"),
        (
            DENIAL,
            "ordinary",
            f"(?:version 2 of the )?ordinary (?:gnu )?{GPL}(?: version 2)?",
        ),
    ],
    "mit": [
        (TAG, "spdx", f"{SPDX} mit"),
        (WORDING, "hereby", f"{MIT_START} obtaining a copy of this software"),
        (
            WORDING,
            "substantial",
            "shall be included in all copies or substantial portions",
        ),
        (ADDRESS, "opensource", f"{OSI} mit"),
        (ADDRESS, "license", "mit license org"),
        (NAME, "under", f"{GRANTED_UNDER}mit(?: {LICENSE})?"),
        (NAME, LICENSE_KEYWORDS, f"mit (?:style |x11 )?{LICENSE}"),
        (NAME, "expat", f"expat {LICENSE}"),
        (SHORT, LICENSE_KEYWORDS, f"{LICENSE} mit"),
        (SHORT, "licensed licenced", "mit licen[cs]ed"),
    ],
    "mit-0": [
        (TAG, "spdx", f"{SPDX} mit 0"),
        (NAME, "attribution", f"(?:{GRANTED_UNDER})?mit no attribution"),
    ],
    "apache-2": [
        (TAG, "spdx", f"{SPDX} apache 2 0"),
        (
            WORDING,
            "perpetual",
            "each contributor hereby grants to you a perpetual worldwide",
        ),
        (ADDRESS, "apache", "apache org licenses license 2 0"),
        (ADDRESS, "opensource", f"{OSI} apache 2 0"),
        (NAME, "apache", f"apache (?:software |public )?{LICENSE} {V}2"),
        (
            SHORT,
            "apache apache2 apachev2",
            f"apache{JOINED_VERSION_PREFIX}2(?: 0)? licen[cs]ed?",
        ),
        (SHORT, "apache", f"(?:{GRANTED_UNDER}|{LICENSE} )apache {V}2"),
        (SHORT, "asl", f"asl {V}2 0"),
    ],
    "apache-1.1": [
        (TAG, "spdx", f"{SPDX} apache 1 1"),
        (NAME, "apache", f"apache (?:software )?{LICENSE} {V}1 1"),
    ],
    "apache": [
        (NAME, "apache", "licensed to the apache software foundation"),
        (SHORT, "apache", f"apache (?:software )?{LICENSE}"),
    ],
    "bsd": [
        (WORDING, "redistribution", f"{BSD_START} permitted"),
        (WORDING, "redistribution", f"{BSD_FORMS} are (?:freely )?permitted"),
        (SHORT, "bsd", "bsd (?:style |like )?licen[cs]ed?"),
        (SHORT, "berkeley", f"berkeley software distribution {LICENSE}"),
    ],
    "bsd-2-clause": [
        (TAG, "spdx", f"{SPDX} bsd 2 clause"),
        (
            WORDING,
            "redistribution",
            rf"{BSD_START} (?:(?!endorse )\S+ ){{1,80}}?{BSD_TWO_END}",
        ),
        (ADDRESS, "opensource", f"{OSI} bsd 2 clause"),
        (NAME, "bsd", f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?"),
        (NAME, "simplified freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", f"{SPDX} bsd 3 clause"),
        (
            WORDING,
            "endorse",
            rf"{BSD_START} (?:(?!advertising )\S+ ){{1,120}}?to endorse",
        ),
        (ADDRESS, "opensource", f"{OSI} bsd 3 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
        ),
        (NAME, "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", f"{SPDX} bsd 4 clause"),
        (
            WORDING,
            "advertising",
            rf"{BSD_START} (?:\S+ ){{1,120}}?advertising materials",
        ),
        (
            NAME,
            "bsd",
            f"bsd (?:4|four) clause|(?:original|(?:4|four) clause) bsd {LICENSE}",
        ),
    ],
    "0bsd": [
        (WORDING, "hereby", f"{ISC_START} the software is provided"),
        (NAME, "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
        (SHORT, "0bsd", "0bsd"),
    ],
    "isc": [
        (TAG, "spdx", f"{SPDX} isc"),
        (WORDING, "hereby", f"{ISC_START} provided that"),
        (ADDRESS, "opensource", f"{OSI} isc"),
        (NAME, "isc", f"isc {LICENSE}|{LICENSE} isc"),
    ],
    "zlib": [
        (TAG, "spdx", f"{SPDX} zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ],
    "bsl-1": [
        (TAG, "spdx", f"{SPDX} bsl 1 0"),
        (WORDING, "hereby", f"{MIT_START} or organization obtaining a copy"),
        (ADDRESS, "boost", "boost org license 1 0"),
        (NAME, "boost", f"boost software {LICENSE}"),
    ],
    "gpl": [
        (ADDRESS, "gnu", f"{GNU}gpl|gnu org copyleft gpl"),
        (NAME, "general", f"(?:gnu )?{GPL}"),
        (NAME, "publique", "licence publique générale(?: gnu)?"),
        (NAME, "licencia", "licencia pública general(?: de)?(?: gnu)?"),
        (SHORT, "gnu", f"gnu {PUBLIC}"),
        (SHORT, "gpl", "(?:gnu )?gpl"),
    ],
    "gpl-1": [(NAME, "general", f"(?:gnu )?{GPL} {FSF}{V}1")],
    "gpl-2": [
        (TAG, "spdx", f"{SPDX} gpl 2 0"),
        (ADDRESS, "gnu", f"{GNU}gpl 2 0"),
        (NAME, "general", f"(?:gnu )?{GPL} (?:gpl )?{FSF}{V}2"),
        (NAME, "general", f"version 2 of the gnu {GPL}"),
        (SHORT, "gpl gpl2 gplv2", f"(?:gnu )?gpl{JOINED_VERSION_PREFIX}2"),
    ],
    "gpl-3": [
        (TAG, "spdx", f"{SPDX} gpl 3 0"),
        (WORDING, "copyleft", f"the gnu {GPL} is a free copyleft license"),
        (
            WORDING,
            "affero",
            rf"use with the gnu affero {GPL} (?:\S+ ){{1,90}}?combination as such",
        ),
        (ADDRESS, "gnu", f"{GNU}gpl 3 0"),
        (NAME, "general", f"(?:gnu )?{GPL} (?:gpl )?{FSF}{V}3"),
        (NAME, "general", f"version 3 of the gnu {GPL}"),
        (SHORT, "gpl gpl3 gplv3", f"(?:gnu )?gpl{JOINED_VERSION_PREFIX}3"),
    ],
    "lgpl": [
        (ADDRESS, "gnu", f"{GNU}lgpl|gnu org copyleft lesser"),
        (NAME, "lesser library", f"(?:gnu )?(?:lesser|library) (?:gnu )?{GPL}"),
        (SHORT, "lgpl", "lgpl"),
    ],
    "lgpl-2": [
        (TAG, "spdx", f"{SPDX} lgpl 2 0"),
        (
            NAME,
            "lesser library",
            f"(?:gnu )?(?:lesser|library) (?:gnu )?{GPL} {FSF}{V}2",
        ),
        (SHORT, "lgpl lgpl2 lgplv2", f"lgpl{JOINED_VERSION_PREFIX}2"),
    ],
    "lgpl-2.1": [
        (TAG, "spdx", f"{SPDX} lgpl 2 1"),
        (ADDRESS, "gnu", f"{GNU}lgpl 2 1"),
        (NAME, "lesser", f"(?:gnu )?lesser (?:gnu )?{GPL} (?:lgpl )?{FSF}{V}2 1"),
        (SHORT, "lgpl lgpl2 lgplv2", f"lgpl{JOINED_VERSION_PREFIX}2 1"),
    ],
    "lgpl-3": [
        (TAG, "spdx", f"{SPDX} lgpl 3 0"),
        (ADDRESS, "gnu", f"{GNU}lgpl 3 0"),
        (NAME, "lesser", f"(?:gnu )?lesser (?:gnu )?{GPL} (?:lgpl )?{FSF}{V}3"),
        (SHORT, "lgpl lgpl3 lgplv3", f"lgpl{JOINED_VERSION_PREFIX}3"),
    ],
    "agpl": [
        (NAME, "affero", f"(?:gnu )?affero (?:gnu )?(?:{GPL}|gpl)"),
        (SHORT, "agpl", "agpl"),
    ],
    "agpl-3": [
        (TAG, "spdx", f"{SPDX} agpl 3 0"),
        (ADDRESS, "gnu", f"{GNU}agpl 3 0"),
        (NAME, "affero", f"(?:gnu )?affero (?:gnu )?(?:{GPL}|gpl) (?:agpl )?{FSF}{V}3"),
        (SHORT, "agpl agpl3 agplv3", f"agpl{JOINED_VERSION_PREFIX}3"),
    ],
    "gfdl": [
        (WORDING, "invariant", "with no invariant sections no front cover texts"),
        (ADDRESS, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (NAME, "documentation", f"free documentation {LICENSE}"),
        (NAME, "lizenz", "gnu lizenz für freie dokumentation"),
        (SHORT, "gfdl fdl", "gfdl|gnu fdl"),
    ],
    "mpl": [(NAME, "mozilla", f"mozilla {PUBLIC}")],
    "mpl-1.1": [
        (NAME, "mozilla", f"mozilla {PUBLIC} {V}1 1"),
        (SHORT, "mpl", f"mpl {V}1 1"),
    ],
    "mpl-2": [
        (TAG, "spdx", f"{SPDX} mpl 2 0"),
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (
            WORDING,
            "secondary",
            r"secondary license means either (?:\S+ ){1,40}?of those licenses",
        ),
        (ADDRESS, "mozilla", "mozilla org (?:en us )?mpl 2 0"),
        (NAME, "mozilla", f"mozilla {PUBLIC} {V}2"),
        (SHORT, "mpl mpl2 mplv2", f"mpl{JOINED_VERSION_PREFIX}2"),
    ],
    "epl": [(NAME, "eclipse", f"eclipse {PUBLIC}")],
    "epl-1": [
        (ADDRESS, "eclipse", "eclipse org legal epl v10"),
        (NAME, "eclipse", f"eclipse {PUBLIC} {V}1"),
        (SHORT, "epl", f"epl {V}1 0"),
    ],
    "epl-2": [
        (ADDRESS, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
        (NAME, "eclipse", f"eclipse {PUBLIC} {V}2"),
        (SHORT, "epl", f"epl {V}2 0"),
    ],
    "cddl": [
        (NAME, "development", f"common development and distribution {LICENSE}"),
        (SHORT, "cddl", f"cddl (?:{V}1|{LICENSE}|header)"),
    ],
    "eupl": [
        (NAME, "european", f"european union {PUBLIC}"),
        (SHORT, "eupl", "eupl"),
    ],
    "artistic": [
        (WORDING, "perl", "under the same terms as perl itself"),
        (
            WORDING,
            "semblance",
            "copyright holder maintains some semblance of artistic control",
        ),
        (
            NAME,
            "artistic",
            f"(?:under the|terms of the|perl|clarified) artistic {LICENSE}",
        ),
    ],
    "artistic-2": [
        (TAG, "spdx", f"{SPDX} artistic 2 0"),
        (
            NAME,
            "artistic",
            f"(?:under the |terms of the |perl )?artistic {LICENSE} {V}2",
        ),
    ],
    "psf": [
        (TAG, "spdx", f"{SPDX} (?:psf|python) 2 0"),
        (WORDING, "python", "under the same terms as python itself"),
        (NAME, "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ],
    "ofl": [
        (WORDING, "font", f"{MIT_START} obtaining a copy of the font software"),
        (ADDRESS, "ofl", "scripts sil org ofl"),
        (NAME, "font", f"open font {LICENSE}"),
        (SHORT, "ofl", f"ofl {V}1 [01]"),
    ],
    "cc-by": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by"),
        (NAME, "commons", CC),
        (NAME, "commons", LEGAL_CODE),
        (NAME, "namensnennung", "creative commons namensnennung"),
        (
            NAME,
            "atribución reconocimiento",
            "creative commons (?:atribución|reconocimiento)",
        ),
        (SHORT, "cc", "cc by"),
    ],
    "cc-by-sa": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by sa"),
        (NAME, "commons", f"{CC} {SA}"),
        (NAME, "commons", f"{LEGAL_CODE} {SA}"),
        (
            NAME,
            "weitergabe",
            "(?:creative commons )?namensnennung weitergabe unter gleichen",
        ),
        (
            NAME,
            "partage",
            "(?:creative commons )?attribution partage dans les mêmes conditions",
        ),
        (NAME, "atribución", "(?:creative commons )?atribución compartir ?igual"),
        (SHORT, "cc", "cc by sa"),
    ],
    "cc-by-nd": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by nd"),
        (NAME, "commons", f"{CC} {ND}"),
        (NAME, "commons", f"{LEGAL_CODE} {ND}"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
        ),
        (SHORT, "cc", "cc by nd"),
    ],
    "cc-by-nc": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by nc"),
        (NAME, "commons", f"{CC} {NC}"),
        (NAME, "commons", f"{LEGAL_CODE} {NC}"),
        (
            NAME,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell",
        ),
        (NAME, "commerciale", f"{CC} pas d(?: |’)utilisation commerciale"),
        (NAME, "atribución", "(?:creative commons )?atribución no ?comercial"),
        (SHORT, "cc", "cc by nc"),
    ],
    "cc-by-nc-sa": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by nc sa"),
        (NAME, "commons", f"{CC} {NC} {SA}"),
        (NAME, "commons", f"{LEGAL_CODE} {NC} {SA}"),
        (SHORT, "cc", "cc by nc sa"),
    ],
    "cc-by-nc-nd": [
        (ADDRESS, "creativecommons", f"{CC_SITE} by nc nd"),
        (NAME, "commons", f"{CC} {NC} {ND}"),
        (NAME, "commons", f"{LEGAL_CODE} {NC} {ND}"),
        (SHORT, "cc", "cc by nc nd"),
    ],
    "cc0": [
        (WORDING, "waived", "waived all copyright and related or neighbou?ring rights"),
        (ADDRESS, "creativecommons", "creativecommons org publicdomain zero"),
        (NAME, "zero", "(?:creative commons|cc) zero"),
        (SHORT, "cc0", "(?:creative commons )?cc0"),
    ],
    "creative-commons": [
        (HINT, "commons", f"creative commons (?:{LICENSE}|lizenz)"),
        (HINT, "reserved", "some rights reserved"),
    ],
    "public-domain": [
        (ADDRESS, "creativecommons", "creativecommons org publicdomain mark"),
        (
            NAME,
            "domain",
            "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
        ),
        (NAME, "domain", "this (?:work|file|code|text|image) is in the public domain"),
        (NAME, "disclaims", "the author disclaims copyright"),
        (HINT, "restrictions", "no known copyright restrictions"),
        (HINT, "gemeinfrei", "ist gemeinfrei"),
        (HINT, "domaine", "est dans le domaine public"),
        (HINT, "dominio", "(?:es de|está en el) dominio público"),
    ],
    "unlicense": [
        (TAG, "spdx", f"{SPDX} unlicense"),
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (ADDRESS, "unlicense", "unlicense org"),
        (SHORT, "unlicense", "the unlicense"),
    ],
    "odbl": [
        (ADDRESS, "opendatacommons", "opendatacommons org licenses odbl"),
        (NAME, "database", f"open database {LICENSE}"),
        (SHORT, "odbl", "odbl"),
    ],
    "odc-by": [
        (NAME, "commons", f"open data commons attribution {LICENSE}"),
        (SHORT, "odc", "odc by"),
    ],
    "all-rights-reserved": [
        (
            WORDING,
            "reproduced",
            "no part of this (?:publication|book|work) may be reproduced",
        ),
        (SHORT, "reserved", "all rights (?:are )?reserved"),
        (SHORT, "vorbehalten", "alle rechte vorbehalten"),
        (SHORT, "réservés", "tous droits réservés"),
        (SHORT, "derechos", "todos los derechos reservados"),
        (SHORT, "direitos", "todos os direitos reservados"),
        (SHORT, "riservati", "tutti i diritti (?:sono )?riservati"),
        (SHORT, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "proprietary": [
        (NAME, "agreement", f"end user {LICENSE} agreement"),
        (
            SHORT,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (
            SHORT,
            "prohibited",
            r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,10}prohibited",
        ),
        (
            HINT,
            "written",
            "(?:reproduced|copied) without (?:the )?(?:prior |express )*written",
        ),
    ],
    "non-commercial": [
        (SHORT, "commercial noncommercial", f"for {NC} (?:use|purposes) only"),
        (SHORT, "commercial", "not for commercial use"),
        (HINT, "research academic", "for (?:research|academic) (?:use|purposes) only"),
    ],
    "hpnd": [
        (WORDING, "hereby", f"{ANY_PURPOSE} {NO_FEE}"),
        (NAME, "historical", "historical permission notice and disclaimer"),
    ],
    "fsf-permissive": [
        (
            WORDING,
            "unlimited",
            "gives unlimited permission to copy (?:and or )?distribute",
        ),
        (WORDING, "royalty", "are permitted in any medium without royalty"),
    ],
    "verbatim-copying": [
        (
            WORDING,
            "verbatim",
            "permission is granted to make and distribute verbatim copies",
        ),
    ],
    "postgresql": [
        (
            WORDING,
            "hereby",
            f"{ANY_PURPOSE} without fee and without a written agreement is hereby",
        ),
        (NAME, "postgresql", f"postgresql {LICENSE}"),
    ],
    "unicode": [
        (WORDING, "unicode", f"{MIT_START} obtaining a copy of the unicode data files"),
        (ADDRESS, "unicode", "unicode org (?:copyright html|license txt|terms of use)"),
        (NAME, "unicode", f"unicode (?:inc )?{LICENSE}"),
    ],
    "afl": [(NAME, "academic", f"academic free {LICENSE}")],
    "apsl": [(NAME, "apple", f"apple public source {LICENSE}")],
    "beerware": [(NAME, "beer beerware", f"beer ?ware {LICENSE}")],
    "bitstream-vera": [
        (WORDING, "fonts", "a copy of the fonts accompanying this license")
    ],
    "blue-oak": [(NAME, "oak", f"blue oak model {LICENSE}")],
    "busl": [(NAME, "business busl", f"business source {LICENSE}|busl 1 1")],
    "cdla": [
        (
            NAME,
            "community cdla",
            f"community data {LICENSE}|cdla (?:permissive|sharing)",
        )
    ],
    "cecill": [(NAME, "cecill", f"cecill (?:[bc]|{V}2|{LICENSE})|licence cecill")],
    "cern-ohl": [(NAME, "cern", f"cern (?:open hardware {LICENSE}|ohl)")],
    "commons-clause": [(NAME, "commons", f"commons clause (?:{LICENSE}|restriction)")],
    "cpal": [(NAME, "attribution", f"common public attribution {LICENSE}")],
    "cpl": [(NAME, LICENSE_KEYWORDS, f"common {PUBLIC}")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "ecl": [(NAME, "educational", f"educational community {LICENSE}")],
    "elastic": [(NAME, "elastic", f"elastic {LICENSE}")],
    "etalab": [(NAME, "ouverte etalab", "licence ouverte|etalab 2 0")],
    "free-art": [(NAME, LICENSE_KEYWORDS, f"free art {LICENSE}|licence art libre")],
    "ftl": [(NAME, "freetype", f"freetype (?:project )?{LICENSE}")],
    "gutenberg": [(NAME, "gutenberg", f"project gutenberg(?: tm)? {LICENSE}")],
    "hippocratic": [(NAME, "hippocratic", f"hippocratic {LICENSE}")],
    "ijg": [
        (WORDING, "jpeg", "based in part on the work of the independent jpeg group")
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "lppl": [(NAME, "latex lppl", f"latex project {PUBLIC}|lppl")],
    "ms-pl": [(NAME, "microsoft", f"microsoft {PUBLIC}")],
    "ms-rl": [(NAME, "microsoft", f"microsoft reciprocal {LICENSE}")],
    "mulan": [(NAME, "mulan", f"mulan (?:psl|permissive software {LICENSE})")],
    "ncsa": [(NAME, "ncsa", f"ncsa open source {LICENSE}")],
    "ogl": [(NAME, "government", f"open government {LICENSE}")],
    "openldap": [(NAME, "openldap", f"openldap {PUBLIC}")],
    "openrail": [(NAME, "openrail rail", f"open ?rail (?:m|{LICENSE})")],
    "openssl": [(NAME, "openssl", f"openssl {LICENSE}")],
    "osl": [(NAME, LICENSE_KEYWORDS, f"open software {LICENSE}")],
    "pddl": [(NAME, "dedication", f"public domain dedication and {LICENSE}")],
    "php": [(NAME, "php", f"the php {LICENSE}")],
    "polyform": [
        (NAME, "polyform", f"polyform (?:{NC}|shield|strict|perimeter|small business)")
    ],
    "rsa-md": [
        (WORDING, "rsa", "provided that it is identified as the rsa data security")
    ],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{LICENSE}|same terms as ruby")],
    "sgi-b": [(NAME, "sgi", f"sgi free software {LICENSE} b")],
    "sleepycat": [(NAME, "sleepycat", f"sleepycat (?:public )?{LICENSE}")],
    "sspl": [(NAME, "server sspl", f"server side {PUBLIC}|sspl")],
    "tcl": [
        (WORDING, "royalty", "no written agreement license or royalty fee is required")
    ],
    "upl": [(NAME, "permissive", f"universal permissive {LICENSE}")],
    "vim": [(NAME, "vim", f"vim {LICENSE}")],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software|document) (?:notice and |and document )?{LICENSE}",
        )
    ],
    "wtfpl": [(SHORT, "wtfpl", "wtfpl")],
    "x11": [(NAME, "x11", f"x11 {LICENSE}")],
    "zpl": [(NAME, "zope", f"zope {PUBLIC}")],
}

RULES = (
    *(
        Rule(label, NAME, text.split()[0], text, True)
        for text, label in BASE_PHRASES.items()
    ),
    *(
        Rule(label, *spec)
        for label, rule_specs in SIGNATURES.items()
        for spec in rule_specs
    ),
)
