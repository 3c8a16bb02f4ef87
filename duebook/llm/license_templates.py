"""Standard notice templates for widely used licenses, as published by their stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice.

    Attributes:
        license: The SPDX identifier, if one exists.
        key_words: Words in `text` that must be aligned because they distinguish this license.
            The search starts from each occurrence of the first keyword, which should be rare.
        text: The notice text.
    """

    license: str
    key_words: str
    text: str


def _build_gnu_templates(
    spdx_prefix: str, name: str, version: str
) -> list[LicenseTemplate]:
    key_words = f"GNU {name.split()[0]} {version}"
    short_notice = f"licensed under the GNU {name} Public License, version {version}"
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{name} Public License as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version"
    )
    return [
        LicenseTemplate(f"{spdx_prefix}-only", key_words, short_notice),
        LicenseTemplate(f"{spdx_prefix}-or-later", f"{key_words} later", header),
    ]


def _build_creative_commons_templates(terms: str, name: str) -> list[LicenseTemplate]:
    spdx_id = f"CC-{terms}-4.0"
    long_notice = f"licensed under a Creative Commons {name} 4.0 International License"
    return [
        LicenseTemplate(spdx_id, f"CC {terms} 4", f"licensed under CC {terms} 4.0"),
        LicenseTemplate(spdx_id, f"Commons {name} 4", long_notice),
    ]


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

STANDARD_TEMPLATES = (
    LicenseTemplate("MIT", "MIT License", "released under the MIT License"),
    LicenseTemplate(
        "MIT",
        "sublicense hereby",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "Redistribution reproduce", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        "Redistribution endorse",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "hereby fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla 2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_gnu_templates("GPL-2.0", "General", "2"),
    *_build_gnu_templates("GPL-3.0", "General", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
)
