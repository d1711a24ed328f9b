r"""License signatures: patterns for license names, identifiers, URLs and distinctive phrases.

Patterns are matched against lowercase words joined by single spaces, so `GPL-2.0` is normalized to
`gpl 2 0`. Each pattern starts with a keyword, or a parenthesized alternation of keywords, and ends
at a word boundary. The macro `V` expands to an optional `version` or `v`, `LATER` expands to
`or any later version` and its short forms, and `license` also matches the British spelling. Labels
follow SPDX identifiers. In the rule tables, an indented line continues the previous line.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule whose priority also serves as its confidence percentage.

    A rule without a label only suppresses other matches. A `core` signature is a literal phrase
    that is reported even when another match suppresses it.
    """

    label: str | None
    pattern: str
    priority: int
    core: bool = False

    @property
    def keywords(self) -> list[str]:
        """The keywords that a match can start with."""
        keywords = self.pattern.split(" ")[0].removesuffix("(").strip("()").split("|")
        if not all(
            re.fullmatch(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", word) for word in keywords
        ):
            raise ValueError(f"A signature must begin with a keyword: {self.pattern}")
        return keywords

    @property
    def regex(self) -> str:
        """The full regular expression, anchored at the keyword. Core rules skip macro expansion."""
        pattern = self.pattern
        for macro, expansion in () if self.core else _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        return f"^(?:{pattern})(?![^ ])"


_PATTERN_MACROS = {
    "V": "(version |ver |v ?)?",
    "LATER": "(of the license )?or (at your option )?(any )?(later|newer|higher)( version)?",
    "license": "licen[cs]e",
}

_CORE_RULES = """
gpl     gnu general public license
apache  apache license
cc-by   cc by
mit     mit license
"""

_NEGATION_RULES = r"""
-  (not|never) (licensed|released|distributed|available) under (the terms of )?(the |an? )?\S+
-  (not|never) (covered|governed) by (the |an? )?\S+
-  (formerly|previously|longer) (licensed|released|distributed|available) under (the |an? )?\S+
-  (compatible|incompatible) with (the |an? )?\S+
-  unlike (the |an? )?\S+
-  (gpl|lgpl|agpl|bsd) (in)?compatible
-  cc by (e ?mail|mail|post|fax|mistake|accident|default)
-  public domain (name|server|controller)s?
"""

_LICENSE_TEXT_RULES = r"""
mit            permission is hereby granted free of charge to any person obtaining a copy of this
                 software
mit            copyright notice and this permission notice shall be included in all copies or
                 substantial portions
x11            except as contained in this notice the name of the x consortium shall not be used
bsl-1.0        permission is hereby granted free of charge to any person or organization obtaining a
                 copy of the software and accompanying documentation
ofl-1.1        permission is hereby granted free of charge to any person obtaining a copy of the
                 font software
ofl-1.1        neither the font software nor any of its individual components
unicode        permission is hereby granted free of charge to any person obtaining a copy of (the
                 unicode )?data files
ncsa           redistributions of source code must retain the above copyright notice this list of
                 conditions and the following disclaimers
bsd            redistribution and use in source and binary forms with or without modification are
                 permitted
bsd            redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   neither the names? of( \S+){1,10} nor the names of (its|their) contributors may be
                 used to endorse or promote
bsd-4-clause   advertising materials mentioning features or use of this software must display the
                 following acknowledge?ment
bsd-3-clause-clear  express or implied licenses to any party s patent rights are granted by this
                      license
isc            permission to use copy modify and (or )?distribute this software for any purpose with
                 or without fee is hereby granted provided that
0bsd           permission to use copy modify and or distribute this software for any purpose with or
                 without fee is hereby granted the software is provided
hpnd           permission to use copy modify and distribute this software and its documentation for
                 any purpose and without fee is hereby granted
postgresql     permission to use copy modify and distribute this software and its documentation for
                 any purpose without fee and without a written agreement
zlib           origin of this software must not be misrepresented
zlib           altered source versions must be plainly marked as such
unlicense      unencumbered software released into the public domain
unlicense      anyone is free to copy modify publish use compile sell or distribute this software
cc0-1.0        waived all copyright and related or neighbou?ring rights
cc0-1.0        dedicated all copyright and related and neighbou?ring rights to this software to the
                 public domain
beerware       stuff is worth it you can buy me a beer in return
json           software shall be used for good not evil
fsfap          copying and distribution of this file with or without modification are permitted in
                 any medium without royalty
fsful          unlimited permission to copy distribute and modify it
blessing       disclaims copyright to this source code in place of a legal notice here is a blessing
apache-2.0     licensed to the apache software foundation asf under one or more contributor license
                 agreements
apache-2.0     unless required by applicable law or agreed to in writing software distributed under
                 the license is distributed on an as is basis
mpl-2.0        copy of the mpl was not distributed with this file
mpl-2.0        secondary licenses as defined by the mozilla public license V2 0
epl            accompanying program is provided under the terms of this eclipse public license
cpl-1.0        accompanying program is provided under the terms of this common public license
gfdl           invariant sections no front cover texts and no back cover texts
agpl-3.0       designed to ensure cooperation with the community in the case of network server
                 software
gpl-3.0        copyleft license for software and other kinds of works
artistic       redistribute it and or modify it under the same terms as perl (5 )?itself
openssl        developed by the openssl project for use in the openssl toolkit
ijg            based in part on the work of the independent jpeg group
lppl           lppl maintenance status
ogl-uk         contains public sector information licensed under the open government license
proprietary    (unauthorized|unauthorised) copying of this file via any medium is strictly
                 prohibited
proprietary    reproduced stored in a retrieval system or transmitted in any form
"""

_VERSION_RULES = r"""
gpl-1.0            gnu general public license V1( 0)?
gpl-2.0            gnu general public license (gpl )?V2( 0)?
gpl-3.0            gnu general public license (gpl )?V3( 0)?
gpl-2.0-or-later   gnu general public license (as published by the free software foundation
                     )?(either )?V2( 0)? LATER
gpl-3.0-or-later   gnu general public license (as published by the free software foundation
                     )?(either )?V3( 0)? LATER
gpl-2.0            gnu general public license as published by the free software foundation V2
gpl-3.0            gnu general public license as published by the free software foundation V3
gpl-1.0            gpl V1 0
gpl-2.0            gpl V2( 0)?( only)?
gpl-3.0            gpl V3( 0)?( only)?
gpl-2.0-or-later   gpl V2( 0)? LATER
gpl-3.0-or-later   gpl V3( 0)? LATER
gpl-2.0            (gplv2|gpl2)
gpl-3.0            (gplv3|gpl3)
gpl-2.0-or-later   (gplv2|gpl2) LATER
gpl-3.0-or-later   (gplv3|gpl3) LATER
lgpl-2.0           gnu library general public license (as published by the free software foundation
                     )?(either )?V2( 0)?
lgpl-2.1           gnu lesser general public license (lgpl )?V2 1
lgpl-3.0           gnu lesser general public license (lgpl )?V3( 0)?
lgpl-2.1-or-later  gnu lesser general public license (as published by the free software foundation
                     )?(either )?V2 1 LATER
lgpl-3.0-or-later  gnu lesser general public license (as published by the free software foundation
                     )?(either )?V3( 0)? LATER
lgpl-2.0           lgpl V2( 0)?
lgpl-2.1           lgpl V2 1( only)?
lgpl-3.0           lgpl V3( 0)?( only)?
lgpl-2.1-or-later  lgpl V2 1 LATER
lgpl-3.0-or-later  lgpl V3( 0)? LATER
lgpl-2.1           (lgplv2|lgpl2) 1
lgpl-3.0           (lgplv3|lgpl3)
agpl-1.0           affero general public license V1( 0)?
agpl-3.0           gnu affero general public license (agpl )?V3( 0)?
agpl-3.0-or-later  gnu affero general public license (as published by the free software foundation
                     )?(either )?V3( 0)? LATER
agpl-3.0           agpl V3( 0)?( only)?
agpl-3.0-or-later  agpl V3( 0)? LATER
agpl-3.0           (agplv3|agpl3)
gfdl-1.1           gnu free documentation license V1 1
gfdl-1.2           gnu free documentation license V1 2
gfdl-1.3           gnu free documentation license V1 3
gfdl-1.2           (gfdl|fdl) V1 2
gfdl-1.3           (gfdl|fdl) V1 3
apache-1.0         apache (software )?license V1 0
apache-1.1         apache (software )?license V1 1
apache-2.0         apache (software )?license V2( 0)?
apache-2.0         apache V2( 0)? license
apache-2.0         apache 2 0(?! \d| server| web)
apache-2.0         apache org licenses license 2 0
apache-2.0         asl V2 0
mit                spdx license identifier mit
mit                opensource org licenses? mit
mit-0              mit no attribution
mit-0              spdx license identifier mit 0
isc                spdx license identifier isc
zlib               spdx license identifier zlib
bsd-1-clause       bsd 1 clause
bsd-2-clause       bsd (2|two) clause
bsd-2-clause       (2|two) clause bsd
bsd-2-clause       simplified bsd license
bsd-2-clause       freebsd license
bsd-2-clause-patent  bsd 2 clause (plus )?patent
bsd-3-clause       bsd (3|three) clause
bsd-3-clause       (3|three) clause bsd
bsd-3-clause       (new|modified|revised) bsd license
bsd-3-clause-clear  bsd 3 clause clear
bsd-4-clause       bsd (4|four) clause
bsd-4-clause       original bsd license
0bsd               0bsd
0bsd               bsd zero clause
mpl-1.0            mozilla public license V1 0
mpl-1.1            mozilla public license V1 1
mpl-2.0            mozilla public license V2( 0)?
mpl-1.1            mpl V1 1
mpl-2.0            mpl V2( 0)?
npl-1.1            netscape public license V1 1
epl-1.0            eclipse public license V1 0
epl-2.0            eclipse public license V2 0
epl-1.0            epl (V1 0|v10)
epl-2.0            epl (V2 0|v20)
cpl-1.0            common public license V1 0
cddl-1.0           common development and distribution license (cddl )?V1 0
cddl-1.1           common development and distribution license (cddl )?V1 1
cddl-1.0           cddl V1 0
cddl-1.1           cddl V1 1
eupl-1.1           european union public license (eupl )?V1 1
eupl-1.2           european union public license (eupl )?V1 2
eupl-1.1           eupl V1 1
eupl-1.2           eupl V1 2
artistic-1.0       artistic (license )?V1 0
artistic-2.0       artistic (license )?V2 0
afl-2.1            academic free license V2 1
afl-3.0            academic free license (afl )?V3 0
afl-3.0            afl V3 0
osl-2.1            open software license V2 1
osl-3.0            open software license (osl )?V3 0
osl-3.0            osl V3 0
ecl-2.0            educational community license V2 0
bsl-1.0            boost software license V1 0
bsl-1.0            bsl 1 0
busl-1.1           business source license V1 1
busl-1.1           (busl|bsl) 1 1
sspl-1.0           server side public license V1( 0)?
sspl-1.0           sspl V1( 0)?
elastic-2.0        elastic license V2( 0)?
upl-1.0            universal permissive license (upl )?V1 0
ofl-1.1            sil open font license V1 1
ofl-1.1            ofl V1 1
lppl-1.3           latex project public license (either )?V1 3[abc]?
python-2.0         python software foundation license V2( 0)?
php-3.01           php license V3 01
zpl-2.1            zope public license (zpl )?V2 1
cecill-2.1         cecill (license )?V2 1
cecill-b           cecill b
cecill-c           cecill c
mulanpsl-2.0       mulan (psl|permissive software license) V2
blueoak-1.0.0      blue oak model license V1 0 0
apsl-2.0           apple public source license V2 0
rpl-1.5            reciprocal public license (rpl )?V1 5
nasa-1.3           nasa open source agreement V1 3
odbl-1.0           open database license (odbl )?V1 0
odbl-1.0           odbl V1 0
odc-by-1.0         odc by V1 0
pddl-1.0           pddl V1 0
cdla-permissive-1.0  cdla permissive V1 0
cdla-permissive-2.0  cdla permissive V2 0
cdla-sharing-1.0   cdla sharing V1 0
ogl-uk-3.0         open government license V3( 0)?
etalab-2.0         licence ouverte (open license )?V2 0
dl-de-by-2.0       datenlizenz deutschland( \S+)? namensnennung( \S+)? V2 0
cc0-1.0            cc0 1 0( universal)?
cc0-1.0            creativecommons org publicdomain zero 1 0
pdm-1.0            creativecommons org publicdomain mark 1 0
cc-by-2.0          cc by V2 0
cc-by-2.5          cc by V2 5
cc-by-3.0          cc by V3 0
cc-by-4.0          cc by V4 0
cc-by-sa-2.0       cc by sa V2 0
cc-by-sa-2.5       cc by sa V2 5
cc-by-sa-3.0       cc by sa V3 0
cc-by-sa-4.0       cc by sa V4 0
cc-by-nc-2.0       cc by nc V2 0
cc-by-nc-3.0       cc by nc V3 0
cc-by-nc-4.0       cc by nc V4 0
cc-by-nd-3.0       cc by nd V3 0
cc-by-nd-4.0       cc by nd V4 0
cc-by-nc-sa-3.0    cc by nc sa V3 0
cc-by-nc-sa-4.0    cc by nc sa V4 0
cc-by-nc-nd-3.0    cc by nc nd V3 0
cc-by-nc-nd-4.0    cc by nc nd V4 0
cc-by-3.0          creative commons attribution (license )?V3 0
cc-by-4.0          creative commons attribution (license )?V4 0
cc-by-sa-3.0       creative commons attribution share ?alike (license )?V3 0
cc-by-sa-4.0       creative commons attribution share ?alike (license )?V4 0
cc-by-nc-3.0       creative commons attribution non ?commercial V3 0
cc-by-nc-4.0       creative commons attribution non ?commercial V4 0
cc-by-nd-4.0       creative commons attribution no ?deriv\S* V4 0
cc-by-nc-sa-3.0    creative commons attribution non ?commercial share ?alike V3 0
cc-by-nc-sa-4.0    creative commons attribution non ?commercial share ?alike V4 0
cc-by-nc-nd-3.0    creative commons attribution non ?commercial no ?deriv\S* V3 0
cc-by-nc-nd-4.0    creative commons attribution non ?commercial no ?deriv\S* V4 0
cc-by-3.0          creativecommons org licenses by 3 0
cc-by-4.0          creativecommons org licenses by 4 0
cc-by-sa-3.0       creativecommons org licenses by sa 3 0
cc-by-sa-4.0       creativecommons org licenses by sa 4 0
cc-by-nc-4.0       creativecommons org licenses by nc 4 0
cc-by-nd-4.0       creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0    creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0    creativecommons org licenses by nc nd 4 0
"""

_NAME_RULES = r"""
gpl            gnu (gpl|general public license)
gpl            general public license
gpl            gpl license[ds]?
gpl            gnu org (licenses|copyleft) gpl
gpl            licence publique générale gnu
gpl            licencia pública general (de )?gnu
lgpl           gnu (lesser|library) general public license
lgpl           lesser general public license
lgpl           lgpl
agpl           gnu affero general public license
agpl           affero (gpl|general public license)
agpl           agpl
gfdl           gnu free documentation license
gfdl           gfdl
classpath-exception  classpath exception
gcc-exception  gcc runtime library exception
llvm-exception  llvm exceptions?
apache         apache (software )?license[ds]?
apache         apache lizenz
apache         (licence|licencia) apache
mit            mit (style |x11 |expat )?license[ds]?
mit            expat license
mit            mit lizenz
mit            (license|licence|licencia) mit
x11            x11 license
bsd            bsd (style |like )?license[ds]?
bsd            (license|licence|licencia) bsd
isc            isc license
zlib           zlib (libpng )?license
libpng         libpng license
mpl            mozilla public license
epl            eclipse public license
edl            eclipse distribution license
cddl           common development and distribution license
eupl           european union public license
eupl           eupl
artistic       perl artistic license
afl            academic free license
osl            open software license
bsl-1.0        boost software license
busl           business source license
sspl           server side public license
ms-pl          microsoft public license
ms-pl          ms pl
ms-rl          microsoft reciprocal license
ncsa           ncsa open source license
ofl            sil open font license
lppl           latex project public license
psf            python software foundation license
psf            psf license
php            php license
ruby           ruby license
vim            vim license
postgresql     postgresql license
openssl        openssl license
openldap       openldap public license
sleepycat      sleepycat license
ipl            ibm public license
cpal           common public attribution license
w3c            w3c software (and document )?(notice and )?license
unicode        unicode (inc )?license
cecill         cecill
wtfpl          wtfpl
beerware       beerware
unlicense      unlicense
hippocratic    hippocratic license
commons-clause  commons clause
polyform-noncommercial  polyform noncommercial
polyform-shield  polyform shield
openrail       (openrail|creativeml) (open ?rail )?m
odbl           open database license
odc-by         open data commons attribution license
pddl           public domain dedication and license
cdla           community data license agreement
ogl-uk         open government license
cc0-1.0        cc0
cc0-1.0        creative commons zero
cc-by-sa       cc by sa
cc-by-nc       cc by nc
cc-by-nd       cc by nd
cc-by-nc-sa    cc by nc sa
cc-by-nc-nd    cc by nc nd
cc-by          creative commons (attribution|namensnennung|atribución|reconocimiento|paternité)
cc-by-sa       creative commons attribution share ?alike
cc-by-nc       creative commons attribution non ?commercial
cc-by-nd       creative commons attribution no ?deriv\S*
cc-by-nc-sa    creative commons attribution non ?commercial share ?alike
cc-by-nc-nd    creative commons attribution non ?commercial no ?deriv\S*
public-domain  (released|placed|dedicated) (in|into|to) the public domain
proprietary    proprietary and confidential
proprietary    confidential and proprietary
eula           end user license agreement
"""

_HINT_RULES = r"""
all-rights-reserved  all rights reserved
all-rights-reserved  alle rechte vorbehalten
all-rights-reserved  tous droits réservés
all-rights-reserved  todos los derechos reservados
all-rights-reserved  tutti i diritti riservati
creative-commons     creative commons
creative-commons     some rights reserved
public-domain        public domain
noncommercial        (noncommercial|academic|educational|personal) (use|purposes) only
noncommercial        non commercial (use|purposes) only
copyright            copyright (c |© ?)?(19|20)\d\d
copyright            © (19|20)\d\d
unknown-license      (licensed|licenced) under (the terms of )?(the |an? )?\S+
unknown-license      spdx license identifier \S+
"""


def _parse_signatures(table: str, priority: int, core: bool = False) -> list[Signature]:
    rows = (
        line.split(maxsplit=1)
        for line in re.sub(r"\n +", " ", table).strip().splitlines()
    )
    return [
        Signature(label.strip("-") or None, pattern, priority, core)
        for label, pattern in rows
    ]


SIGNATURES = (
    *_parse_signatures(_NEGATION_RULES, 100),
    *_parse_signatures(_LICENSE_TEXT_RULES, 95),
    *_parse_signatures(_VERSION_RULES, 90),
    *_parse_signatures(_CORE_RULES, 70, core=True),
    *_parse_signatures(_NAME_RULES, 70),
    *_parse_signatures(_HINT_RULES, 30),
)
