"""Reference data for licence scans: short licence texts, standard headers and one-line notices.

Common long licences are built in as digests only. Use ``read_license_folder`` to load others from a
folder of text files, such as the SPDX licence list.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from caseloom.session import create_small_df

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Licence text or standard header, keyed by SPDX identifier.
TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_TERMS}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TERMS}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    "GPL-3.0-or-later": _GPL_HEADER,
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice "
    f"appear in all copies.\n{_ISC_DISCLAIMER}",
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Output of ``licenses.compute_license_digests`` for the long licences in Debian's common-licenses
# folder. Entries with three digests cover the full text and two versions truncated at the end of
# the licence terms.
DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ),
    "Artistic-1.0-Perl": (
        "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
    ),
    "BSD-3-Clause": (
        "030702f0f7d6897c747f72a20442300edd5736042aec7979f0c57c86c52be1d1",
    ),
    "CC0-1.0": ("adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",),
    "GFDL-1.2-only": (
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    "GFDL-1.3-only": (
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    "GPL-1.0-only": (
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
        "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    ),
    "GPL-2.0-only": (
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
        "61c7594478130a1142eb250d89fafcca97fdbdfd932a922a1164815dcea8d299",
    ),
    "GPL-3.0-only": (
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
        "3e53a83c74ab393a8f728c2c198e6894787a308a4bff00e3fb9ab649f4e61b79",
    ),
    "LGPL-2.0-only": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    "LGPL-2.1-only": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7",),
    "MPL-2.0": ("8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",),
}

# Names used for each licence in titles and notices.
NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}

# Notices follow the template "<subject> <verb> under <article> <name>".
_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("work", "file", "project", "software")),
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "a")

_RIGHTS_RESERVED_NOTICE = "All rights reserved."
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for all notices and texts, with and without titles."""
    rows = [(ALL_RIGHTS_RESERVED, _RIGHTS_RESERVED_NOTICE)]
    for license_id, names in NAMES.items():
        titles = [f"{article} {name}" for article, name in product(_ARTICLES, names)]
        variants = [
            " ".join(words) for words in product(_SUBJECTS, _VERBS, ["under"], titles)
        ]
        variants.append(f"SPDX-License-Identifier: {license_id}")
        if license_id in TEXTS:
            parts = product(
                ["", *titles], ["", _RIGHTS_RESERVED_NOTICE], [TEXTS[license_id]]
            )
            variants += map("\n".join, parts)
        rows += [(license_id, variant) for variant in variants]
    return create_small_df(spark, rows, "license_id string, text string")


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``digest`` for every variant of the long licences."""
    rows = [
        (license_id, digest)
        for license_id, digests in DIGESTS.items()
        for digest in digests
    ]
    return create_small_df(spark, rows, "license_id string, digest string")


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as ``license_id`` (its name without ``.txt``) and ``text``."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(folder, wholetext=True).select(
        license_id, col("value").alias("text")
    )
