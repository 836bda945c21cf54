"""Names and standard notices used to detect common licences."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A phrase of three or more words that identifies a ``license`` in ``LICENSE_CATEGORIES``."""

    license: str
    category: str
    text: str


def _build_spdx_template(identifier: str, category: str) -> LicenseTemplate:
    return LicenseTemplate(
        identifier, category, f"SPDX-License-Identifier: {identifier}"
    )


def _expand_name_variants(name: str) -> tuple[str, ...]:
    """Add context words to a one-word licence name to reach the three-word template minimum."""
    spellings = (f"{name} License", f"{name} Licence")
    patterns = ("the {}", "an {}", "under {}", "{} Copyright")
    return tuple(
        pattern.format(spelling) for spelling in spellings for pattern in patterns
    )


def _build_gnu_templates(
    code: str, name: str, versions: tuple[str, ...]
) -> list[LicenseTemplate]:
    templates = [LicenseTemplate(code, "copyleft", name)]
    for version in versions:
        identifier = f"{code}-{float(version)}"
        notice = (
            f"you can redistribute it and/or modify it under the terms of the {name} as published"
            f" by the Free Software Foundation, either version {version} of the License"
        )
        names = (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"GNU {code} v{version}",
        )
        phrases = (*names, f"under the {code}v{version}", notice)
        templates += [LicenseTemplate(identifier, "copyleft", text) for text in phrases]
        templates += [
            _build_spdx_template(identifier + suffix, "copyleft")
            for suffix in ("", "-only", "-or-later")
        ]
    return templates


def _build_creative_commons_templates(
    code: str, name: str, category: str
) -> list[LicenseTemplate]:
    # Before version 4.0, NoDerivatives was spelled NoDerivs.
    spellings = (
        name,
        name.replace("NoDerivatives", "NoDerivs").replace("Alike", " Alike"),
    )
    titles = [f"Creative Commons {spelling}" for spelling in dict.fromkeys(spellings)]
    unversioned = [*titles, f"CC {code}"] if "-" in code else titles
    return [LicenseTemplate(f"CC-{code}", category, text) for text in unversioned] + [
        LicenseTemplate(f"CC-{code}-{version}", category, f"{text} {version}")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for text in (*titles, f"CC {code}", f"creativecommons.org/licenses/{code}/")
    ]


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code must"
    " retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

# Maps (SPDX identifier, category) to the licence's short names and the start of its notice.
_LICENSE_PHRASES = {
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}",
    ),
    ("CC0-1.0", "public-domain"): (
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    ("ISC", "permissive"): (
        *_expand_name_variants("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("MIT", "permissive"): (
        *_expand_name_variants("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Unlicense", "public-domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary"): ("All rights reserved",),
}

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(*key, text)
        for key, phrases in _LICENSE_PHRASES.items()
        for text in phrases
    ),
    *(_build_spdx_template(*key) for key in _LICENSE_PHRASES),
    *_build_gnu_templates("GPL", "GNU General Public License", ("2", "3")),
    *_build_gnu_templates("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    *_build_gnu_templates("AGPL", "GNU Affero General Public License", ("3",)),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
)
