"""Find licence notices, also those wrapped over several lines, and name the licence family.

A logistic regression over word unigrams and bigrams gives each line a probability for every
family and for plain text.  It is trained on the notices below, varied the way notices vary
(cut short, wrapped, embedded in other words), and on ordinary lines of the documents at hand.
Lines that speak of licences or rights are no examples of plain text.  The probability from
which a notice is believed is set on ordinary lines left out of the training.

Believed lines are also read together with the lines around them in their paragraph.  Where
these resemble one of their family's notices more than a line does by itself, they are one
notice, reported where it begins.  What resembles none either way is reported line by line as ``unknown``: notices that name no family or one not listed here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import id_column, mix, raw_texts, slices, word_hashes

#: What a notice is called whose family is not known.
UNKNOWN = "unknown"


def gnu_notices(name: str, version: str, program: str = "program") -> list[str]:
    """The three paragraphs that the GNU licences ask for in each file."""
    return [
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this {program}. If not, see <https://www.gnu.org/licenses/>.",
        f"This work is licensed under the {name}, version {version}.",
    ]


def creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


#: Usual wordings of licence notices, by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL": [*gnu_notices("GNU General Public License", "3"), "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": [*gnu_notices("GNU Lesser General Public License", "2.1", "library"), "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AGPL": [*gnu_notices("GNU Affero General Public License", "3"), "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "ISC": [
        "Released under the ISC License.",
        "License: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "CC-BY": creative_commons("BY", "Attribution"),
    "CC-BY-SA": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    UNKNOWN: [
        "All rights reserved.",
        "Copyright (c) 2020 by the authors. All rights reserved.",
        "Copyright © 2020 the original author or authors.",
        "Copyright 2020 Example Company",
        "License: see the file LICENSE",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Tutti i diritti riservati.",
        "This work is in the public domain.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Distributed under the terms of the license in the LICENSE file.",
    ],
}
FAMILIES = list(NOTICES)
PLAIN = len(FAMILIES)
BUCKETS = 1 << 16
#: Ordinary lines used for training and for setting the limit, at most; longer lines count as several.
ORDINARY, LONGEST = 3000, 2000
#: Words on one line of a wrapped notice, in the training.
WRAPPED = 11
#: Other lines between two believed ones, or around them, that may belong to the same notice.
GAP = 2
#: Head start of plain text: a paragraph of which no word is known is a notice once in ten.
HEAD_START = np.append(np.zeros(PLAIN), np.log(9 * PLAIN))
#: Wordings of rights and licences, which no example of plain text may hold.
RIGHTS = re.compile(
    "li[cz]en[cszt]|copyright|©|spdx|public domain|rights reserved|rechte vorbehalten|droits réservés|derechos reservados|diritti riservati".encode()
)
#: Letters in lower case, ASCII punctuation as spaces, line feeds kept.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c == 10 or c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def paragraph_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the unigrams and bigrams of several paragraphs, end to end, and where each begins.

    Each bucket counts once, so repeated words do not add up to a notice.  Every paragraph has
    bucket 0 besides, so none is empty.
    """
    counts = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    words = word_hashes(b" ".join(lines))
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(lines)), counts)
    inner = np.ones(len(words), bool)
    inner[first[counts > 0]] = False  # a paragraph's first word has no word before it
    pairs = mix(np.roll(words, 1) * np.uint64(3) + words)[inner]
    keys = np.concatenate([np.zeros(len(lines), np.int64), *((x >> np.uint64(48)).astype(np.int64) for x in (words, pairs))])
    places = np.unique(np.concatenate([np.arange(len(lines)), owner, owner[inner]]) * BUCKETS + keys)
    return places % BUCKETS, np.searchsorted(places, np.arange(len(lines)) * BUCKETS)


def bigrams(line: bytes) -> set[tuple[bytes, bytes]]:
    words = line.split()
    return set(zip(words, words[1:]))


def resemblance(line: bytes, family: int) -> float:
    """How much of the family's best fitting notice, by word pairs, the line or paragraph holds."""
    own = bigrams(line)
    return max(len(own & known) / len(known) for known in TEMPLATES[family])


def is_part(line: bytes, family: int) -> bool:
    """Whether most word pairs of the line stand in one of the family's notices."""
    own = bigrams(line)
    return any(2 * len(own & known) > len(own) for known in TEMPLATES[family])


TEMPLATES = [[bigrams(n.encode().translate(NORMAL)) for n in NOTICES[f]] for f in FAMILIES]


@dataclass
class NoticeModel:
    """Weights per bucket and class, and the probability from which a notice is believed."""

    weights: np.ndarray
    believed: float = 0.5

    def probabilities(self, lines: list[bytes]) -> np.ndarray:
        """One row per paragraph: a probability for each family, then for plain text."""
        keys, begins = paragraph_features(lines)
        sums = np.add.reduceat(self.weights[keys], begins, axis=0) / np.sqrt(np.diff([*begins, len(keys)]))[:, None] + HEAD_START
        e = np.exp(sums - sums.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _variants(notice: bytes, fill: list[bytes], random: np.random.Generator) -> Iterator[bytes]:
    """The notice as it is, line by line as if wrapped, without its last words, and between other words."""
    words = notice.split()
    if len(words) > 2 * WRAPPED:
        yield from (b" ".join(words[i : i + WRAPPED]) for i in range(0, len(words) - WRAPPED // 2, WRAPPED // 3))
    for i in range(12):
        cut = words[: max(4, len(words) - int(random.integers(0, 3)))] if i else words
        around = [fill[k] for k in random.integers(0, len(fill), 2 * (i % 6))] if fill else []
        yield b" ".join([*around[: len(around) // 2], *cut, *around[len(around) // 2 :]])


def ordinary_lines(docs: DataFrame, most: int) -> list[str]:
    """At most ``most`` different lines, those with the smallest hashes of all; long lines come in pieces.

    Twice as many are expected below the limit that the number of lines sets, so the cluster sends
    no more than that whatever the size of ``docs``.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line rlike '[^ ]'")
    pieces = lines.select(F.explode(F.regexp_extract_all("line", F.lit(f"(?s).{{1,{LONGEST}}}"), F.lit(0))).alias("line"))
    hashed = pieces.select(F.xxhash64("line").alias("hash"), "line")
    different = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    limit = min(2**63 - 1, 2 * most * 2**64 // max(different, 1) - 2**63)
    drawn = hashed.where(F.col("hash") <= limit).distinct().collect()
    return [r.line for r in sorted(drawn)[:most]]


def train_notices(docs: DataFrame, ordinary: int = ORDINARY, rounds: int = 8) -> NoticeModel:
    """Train on the notices and at most ``ordinary`` lines of ``docs`` that are no notices."""
    return fit_notices(ordinary_lines(docs, ordinary), rounds)


def fit_notices(lines: list[str], rounds: int = 8) -> NoticeModel:
    """Train on the notices and those of ``lines`` that do not speak of licences or rights."""
    sample = [line.encode().translate(NORMAL) for line in sorted(lines)]
    sample = [s for s in sample if not RIGHTS.search(s) and max(resemblance(s, f) for f in range(PLAIN)) < 0.2]
    random = np.random.default_rng(11)
    fill = [w for s in sample[:200] for w in s.split()]
    held, learn = sample[::3], [s for i, s in enumerate(sample) if i % 3]
    examples = [(v, f) for f in range(PLAIN) for n in NOTICES[FAMILIES[f]] for v in _variants(n.encode().translate(NORMAL), fill, random)]
    examples += [(s, PLAIN) for s in learn]
    # A notice's words that any text may hold are no notice when they stand alone.
    alone = sorted({w for notices in NOTICES.values() for n in notices for w in n.encode().translate(NORMAL).split()})
    examples += [(w, PLAIN) for w in alone if not RIGHTS.search(w)]
    keys, begins = paragraph_features([x for x, _ in examples])
    rows = np.split(keys, begins[1:])
    weights, squares = np.zeros((BUCKETS, PLAIN + 1)), np.full((BUCKETS, 1), 1e-2)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            scale = len(rows[i]) ** -0.5
            z = weights[rows[i]].sum(axis=0) * scale + HEAD_START
            p = np.exp(z - z.max())
            slope = p / p.sum()
            slope[examples[i][1]] -= 1
            used = np.unique(rows[i])
            squares[used] += float(slope @ slope) * scale**2
            weights[used] -= slope * scale / np.sqrt(squares[used])
    model = NoticeModel(weights.astype(np.float32))
    if held:
        notice = 1 - model.probabilities(held)[:, PLAIN]
        model.believed = float(min(max(0.5, 1.05 * notice.max()), 0.95))
    return model


def _together(lines: list[bytes], believed: list[int]) -> Iterator[list[int]]:
    """Believed lines in groups: those of one paragraph with at most ``GAP`` lines between neighbours."""
    group: list[int] = []
    for at in believed:
        if group and (at - group[-1] > GAP + 1 or not all(line.strip() for line in lines[group[-1] : at])):
            yield group
            group = []
        group.append(at)
    if group:
        yield group


def find_notices(lines: list[bytes], chances: np.ndarray, model: NoticeModel, alike: float) -> Iterator[tuple[int, str, float, float]]:
    """Line, licence, probability and resemblance of each notice in one text, given its lines' probabilities."""
    believed = [at for at in np.flatnonzero(1 - chances[:, PLAIN] >= model.believed).tolist() if lines[at].strip()]
    for group in _together(lines, believed):
        alone = {at: int(chances[at, :PLAIN].argmax()) for at in group}
        held = {at: resemblance(lines[at], family) for at, family in alone.items()}
        family, joined = PLAIN, 0.0
        if min(held.values()) < 1:
            first, last = group[0], group[-1]
            while group[0] - first < GAP and first and lines[first - 1].strip():
                first -= 1
            while last - group[-1] < GAP and last + 1 < len(lines) and lines[last + 1].strip():
                last += 1
            whole = b" ".join(lines[first : last + 1])
            family = int(model.probabilities([whole])[0, :PLAIN].argmax())
            joined = resemblance(whole, family)
        before = PLAIN  # family of the notice that a further line may go on with
        for at in group:
            chance = float(1 - chances[at, PLAIN])
            fits = joined >= alike and joined > held[at] and is_part(lines[at], family)
            if held[at] < max(alike, joined) and before < PLAIN and is_part(lines[at], before):
                continue
            if fits or held[at] >= alike:
                before = family if fits else alone[at]
                yield at, FAMILIES[before], chance, joined if fits else held[at]
            else:
                yield at, UNKNOWN, chance, held[at]


FOUND = pa.schema([
    ("_id", pa.int64()), ("_key", pa.int64()), ("paragraph", pa.int64()), ("licence", pa.string()), ("probability", pa.float64()), ("resemblance", pa.float64()),
])


def licence_notices(docs: DataFrame, model: NoticeModel, alike: float = 0.6) -> DataFrame:
    """Every licence notice in ``docs``.

    Returns ``_id``, ``_key``, ``doc_id``, ``paragraph`` (the 0-based line on which the notice begins),
    ``licence`` (a family, or ``unknown`` where less than ``alike`` of any notice of the family found is
    there), ``probability`` and ``resemblance``.  Null and empty texts and blank lines hold none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, size=1_000_000):
            texts = [t.translate(NORMAL).split(b"\n") for t in batch.column("text").to_pylist()]
            chances = model.probabilities([line for text in texts for line in text])
            ends = np.cumsum([len(t) for t in texts])
            rows = [
                dict(zip(FOUND.names, (batch.column("_id")[i], batch.column("_key")[i], *notice)))
                for i, text in enumerate(texts)
                for notice in find_notices(text, chances[ends[i] - len(text) : ends[i]], model, alike)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, FOUND)

    found = raw_texts(docs).mapInArrow(run, "_id bigint, _key bigint, paragraph bigint, licence string, probability double, resemblance double")
    return found.select("_id", "_key", id_column(), "paragraph", "licence", "probability", "resemblance")
