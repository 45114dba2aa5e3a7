"""The built-in license catalog: full texts, standard headers and one-line notices."""

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# License categories, ordered from least to most restrictive.
CATEGORIES = ("permissive", "copyleft", "noncommercial", "reserved")

# SPDX id -> (category, aliases used in license notices).
UNVERSIONED_LICENSES = {
    "MIT": ("permissive", ()),
    "ISC": ("permissive", ()),
    "0BSD": ("permissive", ("BSD Zero Clause",)),
    "BSD-2-Clause": ("permissive", ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ("permissive", ("3-Clause BSD", "New BSD", "Modified BSD")),
    "Zlib": ("permissive", ()),
    "Unlicense": ("permissive", ()),
}
# SPDX id family -> (category, full name, versions).
VERSIONED_LICENSES = {
    "Apache": ("permissive", "Apache License", ("1.1", "2.0")),
    "BSL": ("permissive", "Boost Software License", ("1.0",)),
    "CC0": ("permissive", "Creative Commons Zero", ("1.0",)),
    "CC-BY": ("permissive", "Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-SA": ("copyleft", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "GPL": ("copyleft", "GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("copyleft", "GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("copyleft", "GNU Affero General Public License", ("3.0",)),
    "GFDL": ("copyleft", "GNU Free Documentation License", ("1.2", "1.3")),
    "MPL": ("copyleft", "Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("copyleft", "Eclipse Public License", ("1.0", "2.0")),
    "CC-BY-NC": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-SA": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-ND": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
}
# Phrases that precede the license name in a one-line notice.
NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "the terms of the"),
)
ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "reserved",
    "All rights reserved.",
)
# The `canonical_digest` of each long license as published. A second digest for the same license omits the appendix
# that follows 'END OF TERMS AND CONDITIONS'.
FULL_TEXT_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3",
    "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367": "GPL-2.0",
    "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370": "GPL-2.0",
    "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e": "GPL-3.0",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3": "MPL-1.1",
    "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d": "MPL-2.0",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return a static table of `license_id`, `category` and `text`, with multiple text variants per license."""
    return _create_literal_df(
        spark,
        [ALL_RIGHTS_RESERVED, *_generate_license_texts()],
        "license_id",
        "category",
        "text",
    )


def known_digests(spark: SparkSession) -> DataFrame:
    """Return a static table of `license_id`, `category` and `digest` for licenses that are too long to bundle."""
    categories = {
        license_id: category for license_id, category, _ in _generate_license_names()
    }
    rows = [
        (license_id, categories[license_id], digest)
        for digest, license_id in FULL_TEXT_DIGESTS.items()
    ]
    return _create_literal_df(spark, rows, "license_id", "category", "digest")


def license_text(license_id: str) -> str | None:
    """Return the bundled full text or standard header, if any, without its title and copyright line."""
    path = Path(__file__).with_name("license_texts") / f"{license_id}.txt"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, ...]], *column_names: str
) -> DataFrame:
    """Build a DataFrame from a single literal, so reading it requires neither a Python worker nor Arrow."""
    parsed = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    columns = (
        F.col("row")[index].alias(name) for index, name in enumerate(column_names)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(parsed).alias("row"))
        .select(*columns)
    )


def _generate_license_texts() -> Iterator[tuple[str, str, str]]:
    for license_id, category, names in _generate_license_names():
        texts = [
            f"SPDX-License-Identifier: {license_id}",
            *map(" ".join, product(*NOTICE_PARTS, names)),
        ]
        if body := license_text(license_id):
            titles = [
                "",
                *names,
                *(
                    f"The {name}{suffix}"
                    for name in names
                    for suffix in ("", f" ({license_id})")
                ),
            ]
            texts += map(
                "\n".join, product(titles, ("", ALL_RIGHTS_RESERVED[2]), [body])
            )
        yield from ((license_id, category, text) for text in texts)


def _generate_license_names() -> Iterator[tuple[str, str, list[str]]]:
    for license_id, (category, names) in UNVERSIONED_LICENSES.items():
        yield license_id, category, [
            name + suffix
            for name in (license_id, *names)
            for suffix in ("", " License")
        ]
    for family, (category, name, versions) in VERSIONED_LICENSES.items():
        for version in versions:
            version_variants = dict.fromkeys((version, version.removesuffix(".0")))
            names = list(
                map(
                    " ".join,
                    product((family, name), ("", "v", "version"), version_variants),
                )
            )
            yield f"{family}-{version}", category, [
                *names,
                f"{family} {version} License",
            ]
