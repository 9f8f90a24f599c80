"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has its usual one-line notices and, where available, its standard header or grant text.
Licences often differ only by a name or version number, so double brackets mark required phrases
whose words must appear consecutively. To detect more licences, pass a table of the full SPDX texts
to ``scan_licenses``.
"""

NO_LICENSE_GRANTED = "LicenseRef-All-Rights-Reserved"

_BSD_CLAUSES = (
    "[[Redistribution and use]] in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)


def _build_gnu_templates(
    kind: str, short_name: str, version: str, release_date: str
) -> tuple[str, ...]:
    title = f"[[GNU {kind} License]]"
    return (
        f"Licensed under the {title}, version [[{version}]].",
        f"Released under the GNU [[{short_name} v{version}]].",
        f"[[GNU {kind} License Version {version}]], {release_date}",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {title} as published by the Free Software Foundation, either"
        f" [[version {version}]] of the License, or (at your option) any later version.",
    )


def _build_gfdl_templates(version: str, release_date: str) -> tuple[str, ...]:
    return (
        *_build_gnu_templates("Free Documentation", "FDL", version, release_date)[:-1],
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        f" the [[GNU Free Documentation License, Version {version}]] or any later version published"
        " by the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no"
        " Back-Cover Texts.",
    )


def _build_creative_commons_templates(
    short_name: str, full_name: str
) -> tuple[str, ...]:
    return (
        f"Licensed under [[CC {short_name} 4.0]].",
        f"This work is licensed under a [[Creative Commons {full_name} 4.0]] International License.",
    )


TEMPLATES = {
    "MIT": (
        "Licensed under the [[MIT]] License.",
        "Permission is [[hereby granted, free of charge]], to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "ISC": (
        "Licensed under the [[ISC]] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " [[without fee is hereby granted]], provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "BSD-2-Clause": ("Licensed under the [[BSD]] [[2-Clause]] License.", _BSD_CLAUSES),
    "BSD-3-Clause": (
        "Licensed under the [[BSD]] [[3-Clause]] License.",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to [[endorse or promote]] products derived from this software"
        " without specific prior written permission.",
    ),
    "Apache-2.0": (
        "Licensed under the [[Apache]] License, Version [[2.0]].",
        'Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this'
        " file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "[[Apache License Version 2.0]], January 2004 http://www.apache.org/licenses/",
    ),
    "MPL-1.1": (
        "Licensed under the [[Mozilla]] Public License, Version [[1.1]].",
        "The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the"
        ' "License"); you may not use this file except in compliance with the License. You may'
        " obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "Licensed under the [[Mozilla]] Public License, Version [[2.0]].",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]."
        " If a copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ),
    "GPL-1.0": _build_gnu_templates("General Public", "GPL", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("General Public", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General Public", "GPL", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_templates(
        "Library General Public", "LGPL", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "Lesser General Public", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "Lesser General Public", "LGPL", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_templates(
        "Affero General Public", "AGPL", "3", "19 November 2007"
    ),
    "GFDL-1.2": _build_gfdl_templates("1.2", "November 2002"),
    "GFDL-1.3": _build_gfdl_templates("1.3", "3 November 2008"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("Creative Commons [[CC0]] 1.0 Universal Public Domain Dedication.",),
    "Unlicense": (
        "This is [[free and unencumbered]] software released into the public domain.",
    ),
    NO_LICENSE_GRANTED: ("All [[rights reserved]].",),
}
