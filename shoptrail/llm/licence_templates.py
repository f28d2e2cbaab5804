"""Text templates used to train the licence classifier and confirm its predictions."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's names, SPDX identifiers and excerpts from its public text."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _make_gnu_family(title: str, short_name: str, *versions: str) -> LicenceFamily:
    grant = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation"
    )
    names = (
        f"the {title}",
        f"the {short_name}",
        *(f"the {short_name}v{v[0]}" for v in versions),
    )
    copy_notice = f"You should have received a copy of the {title} along with this"
    return LicenceFamily(
        names,
        tuple(f"{short_name}-{version}" for version in versions),
        (grant, copy_notice),
    )


def _make_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    short_names = [f"CC {code}" for code, _ in variants]
    full_names = [f"a Creative Commons {title}" for _, title in variants]
    return LicenceFamily(
        (*short_names, *full_names), tuple(f"CC-{code}-4.0" for code, _ in variants)
    )


FAMILIES = {
    "agpl": _make_gnu_family("GNU Affero General Public License", "AGPL", "3.0"),
    "apache": LicenceFamily(
        (
            "the Apache License",
            "the Apache License, Version 2.0",
            "the Apache 2.0 license",
        ),
        ("Apache-2.0",),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenceFamily(
        ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer",
        ),
    ),
    "cc-by": _make_creative_commons_family(("BY", "Attribution")),
    "cc-by-nc": _make_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "cc-by-nd": _make_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-sa": _make_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "gpl": _make_gnu_family("GNU General Public License", "GPL", "2.0", "3.0"),
    "lgpl": _make_gnu_family("GNU Lesser General Public License", "LGPL", "2.1", "3.0"),
    "mit": LicenceFamily(
        ("the MIT License", "the Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software",
        ),
    ),
    "mpl": LicenceFamily(
        ("the Mozilla Public License", "the MPL"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "proprietary": LicenceFamily(
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "No part of this publication may be reproduced without prior written permission",
        )
    ),
    "public-domain": LicenceFamily(
        ("CC0", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
}

# Common phrases that introduce a licence name in a notice.
NOTICE_TEMPLATES = (
    "available under {}",
    "distributed under the terms of {}",
    "licensed under {}",
    "released under {}",
)

# Sentences that use licence vocabulary but do not refer to any known family.
HARD_NEGATIVES = (
    "All tables are reserved for guests, and their rights of way remain.",
    "Apache helicopters were released to the general public for a day.",
    "Dogs must be licensed under the terms of the local law.",
    "Licensed under the Acme Community License, Version 2.0.",
    "Permission is granted to park here, free of charge.",
    "Released under a custom license; see the file for its terms and conditions.",
    "The album is available under a new title, in version 3 or 4.0.",
    "The commons are a creative place, open to any person.",
    "The following documentation is distributed with this software.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "The prisoner was released under the conditions of the court.",
    "The study was published by MIT and is subject to review.",
    "These parts are licensed under the terms of a separate agreement.",
    "You should have received a copy of your driving license by post.",
)


def templates() -> list[tuple[str, str]]:
    """Return all (family name, template text) pairs."""
    return [
        (name, template)
        for name, family in FAMILIES.items()
        for template in (
            *(
                notice.format(title)
                for title in family.names
                for notice in NOTICE_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in family.identifiers
            ),
            *family.passages,
        )
    ]
