"""Default notice templates for the license scan."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """One variant of a notice. Licenses in a ``family`` have similar wording, so only the best match is reported."""

    license: str
    family: str
    category: str
    text: str


def _license_templates(
    license: str, family: str, category: str, *texts: str
) -> list[Template]:
    """Build templates for a license's SPDX tag and each of the given notice texts."""
    spdx_tag = Template(
        license, "SPDX", category, f"SPDX-License-Identifier: {license}"
    )
    return [spdx_tag, *(Template(license, family, category, text) for text in texts)]


def _gnu_templates(acronym: str, name: str, version: str) -> list[Template]:
    return _license_templates(
        f"{acronym}-{float(version)}",
        "GNU",
        "copyleft",
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License as published by the Free Software Foundation, either version {version}",
        f"GNU {name} Public License v{version}",
        f"GNU {name} Public License {float(version)}",
        f"{acronym} version {version}",
        f"{acronym} v{version}",
        f"{acronym}-{float(version)}",
        f"{acronym}v{version} License",
        *(
            f"{prefix} {acronym}v{version}"
            for prefix in ("GNU", "under", "the", "License:")
        ),
    )


def _creative_commons_templates(code: str, name: str, category: str) -> list[Template]:
    return [
        template
        for version in ("2.0", "3.0", "4.0")
        for template in _license_templates(
            f"CC-{code}-{version}",
            "CC",
            category,
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
            f"creativecommons.org/licenses/{code}/{version}",
        )
    ]


# Public license names, their common abbreviations, and the opening words of their standard notices.
DEFAULT_TEMPLATES = (
    Template("All-Rights-Reserved", "reserved", "reserved", "All rights reserved"),
    *_license_templates(
        "MIT",
        "MIT",
        "permissive",
        "under the MIT License",
        "MIT License",
        "MIT Licence",
        "MIT-licensed",
        "License: MIT",
        "licensed under MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *_license_templates(
        "Apache-2.0",
        "Apache",
        "permissive",
        "Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
        "Apache License 2.0",
        "Apache License v2",
        "Apache Software License 2.0",
        "Apache Software License, Version 2.0",
        "Apache 2.0 License",
        "License: Apache-2.0",
        "licensed under Apache 2.0",
    ),
    *_license_templates(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
    ),
    *_license_templates(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
    ),
    *_license_templates(
        "ISC",
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "ISC License",
        "License: ISC",
    ),
    *_license_templates(
        "MPL-2.0",
        "MPL",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License v2",
        "MPL 2.0",
    ),
    *_gnu_templates("GPL", "General", "2"),
    *_gnu_templates("GPL", "General", "3"),
    *_gnu_templates("LGPL", "Lesser General", "2.1"),
    *_gnu_templates("LGPL", "Lesser General", "3"),
    *_gnu_templates("AGPL", "Affero General", "3"),
    *_creative_commons_templates("BY", "Attribution", "permissive"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "no_derivatives"
    ),
    *_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    *_license_templates(
        "CC0-1.0",
        "CC0",
        "public_domain",
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    *_license_templates(
        "Unlicense",
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
        "The Unlicense",
    ),
)
