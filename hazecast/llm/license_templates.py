"""Text templates for detecting common licences."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template for one licence.

    Words in [brackets] distinguish it from similar licences and must all match. In templates long
    enough to be aligned passage by passage, these words must also be contiguous.
    """

    license: str
    name: str
    text: str


# SPDX identifiers mapped to the names used for each licence in prose.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU [Affero] General Public License, version [3]",),
    "Apache-2.0": ("the [Apache] License, Version [2.0]", "the [Apache 2.0] License"),
    "BSD-2-Clause": ("the [BSD 2]-Clause License",),
    "BSD-3-Clause": ("the [BSD 3]-Clause License",),
    "CC-BY-4.0": (
        "[CC BY 4.0]",
        "a Creative Commons [Attribution 4.0] International License",
    ),
    "CC-BY-NC-4.0": (
        "[CC BY-NC 4.0]",
        "a Creative Commons [Attribution-NonCommercial 4.0] International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "[CC BY-NC-ND 4.0]",
        "a Creative Commons [Attribution-NonCommercial-NoDerivatives 4.0] International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "[CC BY-NC-SA 4.0]",
        "a Creative Commons [Attribution-NonCommercial-ShareAlike 4.0] International License",
    ),
    "CC-BY-ND-4.0": (
        "[CC BY-ND 4.0]",
        "a Creative Commons [Attribution-NoDerivatives 4.0] International License",
    ),
    "CC-BY-SA-4.0": (
        "[CC BY-SA 4.0]",
        "a Creative Commons [Attribution-ShareAlike 4.0] International License",
    ),
    "CC0-1.0": ("[CC0] 1.0",),
    "GPL-2.0": ("the [GNU General] Public License, version [2]",),
    "GPL-3.0": ("the [GNU General] Public License, version [3]",),
    "ISC": ("the [ISC] License",),
    "LGPL-2.1": ("the GNU [Lesser] General Public License, version [2.1]",),
    "LGPL-3.0": ("the GNU [Lesser] General Public License, version [3]",),
    "MIT": ("the [MIT] License",),
    "MPL-2.0": ("the [Mozilla] Public License, version [2.0]",),
}
_STATEMENT_PREFIXES = (
    "licensed [under]",
    "released [under]",
    "distributed [under]",
    "[under] the terms of",
)

# The GNU licences share one notice, parameterised by title and version.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the [GNU {}] "
    "Public License as published by the Free Software Foundation, either version [{}] of the "
    "License, or (at your option) any later version."
)
_GNU_TITLES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Grant clauses or standard notices, as officially published for each licence.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = {
    "All-Rights-Reserved": "[All rights reserved]",
    "Apache-2.0": (
        'Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to [endorse or promote] products derived from this software "
        "without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and [unencumbered] software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, "
        "and by any means."
    ),
    **{spdx_id: _GNU_NOTICE.format(*title) for spdx_id, title in _GNU_TITLES.items()},
}

# Disclaimers that follow the notice in the short licences.
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_DISCLAIMERS = {
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": (
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "MIT": _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS"),
    "Unlicense": (
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs "
        "and successors. We intend this dedication to be an overt act of relinquishment in "
        "perpetuity of all present and future rights to this software under copyright law. "
        f"{_NO_WARRANTY.format('AUTHORS')}"
    ),
}

# For each long licence in license_texts/, a phrase that distinguishes it from similar licences.
_MARKER_PHRASES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC-BY-SA-4.0": "are Attribution and ShareAlike",
    "CC0-1.0": "associating CC0 with a Work",
    "GPL-2.0": "under the terms of this General Public License",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "LGPL-2.1": "under the terms of this Lesser General Public License",
    "LGPL-3.0": "refers to version 3 of the GNU Lesser General Public License",
    "MPL-2.0": "Mozilla Foundation is the license steward",
}
# Matches the terms section, which is often copied without the surrounding usage instructions.
_TERMS_PATTERN = re.compile(
    r"\A.*END OF TERMS AND CONDITIONS|Creative Commons Attribution.*jurisdiction or authority",
    re.DOTALL,
)


def _load_full_text_templates(
    spdx_id: str, marker_phrase: str
) -> Iterator[LicenseTemplate]:
    """Yield a full-text template, plus a terms-only one if the text includes usage instructions."""
    text = (
        files("hazecast.llm")
        .joinpath("license_texts", f"{spdx_id}.txt")
        .read_text("utf-8")
    )
    text = text.replace("[", "(").replace("]", ")").strip().rstrip(">.!")
    text = re.sub(
        r"\s+".join(map(re.escape, marker_phrase.split())), r"[\g<0>]", text, count=1
    )
    yield LicenseTemplate(spdx_id, "text", text)
    if terms_match := _TERMS_PATTERN.search(text):
        yield LicenseTemplate(spdx_id, "terms", terms_match[0])


COMMON_LICENSES = (
    *(LicenseTemplate(spdx_id, "notice", text) for spdx_id, text in _NOTICES.items()),
    *(
        LicenseTemplate(spdx_id, "statement", f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _STATEMENT_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, "tag", f"[SPDX-License-Identifier: {spdx_id}]")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, "text", f"{_NOTICES[spdx_id]} {disclaimer}")
        for spdx_id, disclaimer in _DISCLAIMERS.items()
    ),
    *(
        template
        for spdx_id, phrase in _MARKER_PHRASES.items()
        for template in _load_full_text_templates(spdx_id, phrase)
    ),
)
