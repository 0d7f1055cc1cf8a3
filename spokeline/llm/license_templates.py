"""Default templates and phrases for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license's reference text and the minimum fraction of its words that a passage must match."""

    label: str
    text: str
    min_coverage: float = 0.6


# Maps each phrase to its license label. Every occurrence of a phrase is counted.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short license statements. One word can change their meaning, so they require a full match.
_STATEMENTS = [
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("mpl-2", "Mozilla Public License, version 2.0"),
]

# The standard notices that these licenses ask authors to put in their files.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
    the {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version. This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the {name} for more details."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the Software."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free
    to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(Template(label, text, 1.0) for label, text in _STATEMENTS),
    Template(
        "agpl-3",
        _GNU_NOTICE.format(name="GNU Affero General Public License", version=3),
    ),
    Template("apache-2", _APACHE_NOTICE),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}", 0.8),
    Template("gpl-2", _GNU_NOTICE.format(name="GNU General Public License", version=2)),
    Template("gpl-3", _GNU_NOTICE.format(name="GNU General Public License", version=3)),
    Template("isc", _ISC_GRANT),
    Template(
        "lgpl-3",
        _GNU_NOTICE.format(name="GNU Lesser General Public License", version=3),
    ),
    Template("mit", _MIT_GRANT),
    Template("mpl-2", _MOZILLA_NOTICE),
    Template("unlicense", _UNLICENSE_GRANT),
)
