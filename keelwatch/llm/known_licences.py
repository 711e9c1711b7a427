"""Default catalogue for licence scans: full licence texts, standard headers and one-line notices."""

from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Phrase fragments that precede the licence name in a notice.
_SUBJECTS = (
    "work",
    "file",
    "software",
    "code",
    "project",
    "program",
    "document",
    "content",
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_LINKING_PHRASES = ("under", "under the", "under the terms of the")

# SPDX identifiers mapped to the aliases used in notices and titles.
_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License"),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "Unlicense": (),
    "Zlib": ("zlib License",),
}
_VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("2.0",)),
    "BSL": ("Boost Software License", ("1.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("2.0",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Canonical digests of the licence texts shipped by Debian. If a licence has two entries, the
# second covers only its terms, without the appendix on how to apply them.
_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "5f57d6b61084743b67446ff3e70e44dffcfa2c06c2d4c951b32fe38987af371a",
    ),
    (
        "BSD-3-Clause",
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "95d08f6f14e6f0c0fb895336c00accba7de204cafddc9399c0e46a0fefe31027"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "c06cf554d0a14148f515729e542c00be49f154c4958b49627860df4fe5c15561"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "4d64639dc0e9fb34ba5adaf0bd23f028c1cef6103882884f1b3fdb1a25da7840"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "d2015d3377f61ad043d464cc2d0320e350ee6bd9a59f85c01494c123f0e69624"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return each ``licence`` (SPDX identifier) with a ``text`` or ``digest``. Callers may add rows."""
    aliases_by_licence = _build_licence_aliases()
    prefixes = [""] + [f"This {subject} is " for subject in _SUBJECTS]
    rows = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for licence, aliases in aliases_by_licence.items():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += ((licence, f"License: {name}") for name in aliases)
        # Once whitespace is stripped, "under a GPL" would collide with "under AGPL".
        linking_phrases = (
            _LINKING_PHRASES
            if licence.startswith("GPL")
            else (*_LINKING_PHRASES, "under a")
        )
        notices = product(prefixes, _VERBS, linking_phrases, aliases)
        rows += ((licence, " ".join(words)) for words in notices)
    for file in (files(__package__) / "licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        titles = [
            "",
            *map("".join, product(("", "The "), aliases_by_licence.get(licence, ()))),
        ]
        rows += ((licence, f"{title}\n{text}") for title in titles)
    rows = [(*row, None) for row in rows] + [
        (name, None, digest) for name, digest in _DIGESTS
    ]
    columns = list(map(pa.array, zip(*rows)))
    return spark.createDataFrame(pa.table(columns, ["licence", "text", "digest"]))


def _build_licence_aliases() -> dict[str, list[str]]:
    aliases_by_licence = {licence: list(aliases) for licence, aliases in _NAMES.items()}
    for family, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            aliases = product((name, family), ("", "v", "version"), version_variants)
            aliases_by_licence[f"{family}-{version}"] = list(map(" ".join, aliases))
    for terms, name in _CREATIVE_COMMONS.items():
        aliases_by_licence[f"CC-{terms}-3.0"] = [
            f"Creative Commons {name} 3.0 Unported License"
        ]
        aliases_by_licence[f"CC-{terms}-4.0"] = [
            f"Creative Commons {name} 4.0 International License"
        ]
    return {
        licence: [licence, *aliases] for licence, aliases in aliases_by_licence.items()
    }
