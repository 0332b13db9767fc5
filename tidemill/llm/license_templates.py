"""Template phrases that identify license families, and synthetic training paragraphs generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN_LICENSE = "unknown"

# Identifying phrases per family: license names, identifier lines and excerpts from the license text.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "under GPLv2",
        "under GPLv3",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "mozilla.org/MPL/2.0",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "public-domain": (
        "CC0 1.0",
        "The Unlicense",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
    ),
}

# Format strings that embed a license name in a notice.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {} 4.0.",
    "Released under the {}.",
    "This work is distributed under the terms of the {}, version 3.",
    "Copyright 2020 the authors. {}.",
    "Content is available under {} unless otherwise noted.",
)
# Phrases that resemble a license notice but belong to none of the known families.
_HARD_NEGATIVES = (
    "Eclipse Public License",
    "Artistic License 2.0",
    "Boost Software License",
    "SPDX-License-Identifier: Zlib",
    "terms of the license agreement",
    "a driving license",
    "studied at MIT",
    "Apache server version 2.0",
    "open to the general public",
    "all seats are reserved",
    "human rights for all",
    "a creative use of the commons",
    "sent by mail with a cc to the office",
    "GNU tools on BSD",
    "",
)


def generate_training_paragraphs(
    templates: Mapping[str, Sequence[str]], samples_per_family: int
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (family, paragraph) pairs: a notice, sometimes with one word dropped, followed by noise words."""
    rng = random.Random(0)
    phrases = [phrase for family in templates.values() for phrase in family]
    noise_words = " ".join([*phrases, *_NOTICE_FORMATS, *_HARD_NEGATIVES]).split()
    for family, phrases, num_samples in [
        *(
            (family, phrases, samples_per_family)
            for family, phrases in templates.items()
        ),
        (UNKNOWN_LICENSE, _HARD_NEGATIVES, 4 * samples_per_family),
    ]:
        for _ in range(num_samples):
            words = rng.choice(phrases).split()
            if len(words) > 8 and rng.random() < 0.5:
                del words[rng.randrange(len(words))]
            # Separate noise words with a filler token so they cannot accidentally form a license name.
            noise = " x ".join(
                rng.choices(noise_words, k=rng.choice([0, 0, 3, 10, 25]))
            )
            yield family, f"{rng.choice(_NOTICE_FORMATS).format(' '.join(words))} x {noise}"
