"""Similarity join of documents on word n-grams by grouped prefix filtering.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Under one order of all shingles, rare before common, two linked sets
share a shingle within a short prefix of each. Sets with equal prefix and size
form one group; groups meet in the lists of their prefix shingles, group pairs
that fail on size or position are dropped, and the members of the others are
verified exactly.

Single shingles are shared by chance, the more the larger the corpus. Lists are
therefore kept for pairs of neighbours in the order. A shingle that one of two
sets lacks parts at most two such pairs, so a prefix of twice the length still
holds a pair that linked sets share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.blocks import complete_runs, mix, portions, ranges, run_starts, shingles, text_blocks, words_of
from brisa.llm.components import connected_components, forest
from brisa.llm.tables import bounded, documents, kept

SKETCH_BITS = 1024         # at least; larger sets have larger sketches
COMMON_TOKENS = 65_536     # shingles moved to the end of the order; any order gives the same links
COMMON_FROM = 32           # documents that hold a shingle before it counts as common
LIST_MEMBERS = 2_048       # a longer list of documents is compared in tiles of two parts of this size
VERIFY_SHINGLES = 2_000_000
RECENT = 4                 # lists before a place that it remembers, to list sets once that meet often; an even number
# Lists are named by 48 bits. Lists of different sets that share a name only add pairs to compare. Two lists of one set
# would count as one, which could hide a pair there; for 200 lists the chance is below 1 in 10^10.
LIST_NAME = np.uint64(2**64 - 2**16)


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """(batch slice, row, sorted distinct shingles) of every document that has words."""
    for block in text_blocks(batches):
        words = words_of(block)
        for row in range(len(block)):
            found = np.unique(shingles(words.hash[words.first[row]: words.first[row + 1]], size))
            yield block.rows, row, found


def _set_id(found: np.ndarray) -> np.ndarray:
    return mix(np.array([mix(found).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]


def _sketch(found: np.ndarray, bits: int | None = None) -> bytes:
    """Parity of the shingles in each of some buckets: two sketches differ in no more bits than the sets differ in
    shingles."""
    bits = bits or max(SKETCH_BITS, 1 << (min(len(found), 1 << 17) - 1).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _profile(size: int):
    """Per document its set; besides, how many documents of a stretch hold each shingle that several hold."""
    fields = "doc_id long, n_shingles long, set_id long, sketch binary, token long, held long"
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                        ("sketch", pa.binary()), ("token", pa.int64()), ("held", pa.int64())])

    def emit(rows, tokens):
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
        if tokens:
            every = np.concatenate(tokens)
            tokens.clear()
            every.sort()
            first = run_starts(every)
            token, held = every[first], np.diff(np.append(first, len(every)))
            often = held >= 4
            token, held = pa.array(token[often].view(np.int64)), pa.array(held[often])
            gap = pa.nulls(len(token), pa.int64())
            yield pa.RecordBatch.from_arrays([gap, gap, gap, pa.nulls(len(token), pa.binary()), token, held],
                                             schema=schema)

    def profile(batches):
        rows, tokens, total = [], [], 0
        for batch, row, found in _sets(batches, size):
            empty = not len(found)
            rows.append({"doc_id": batch.column("doc_id")[row].as_py(), "n_shingles": len(found),
                         "set_id": None if empty else int(_set_id(found)),
                         "sketch": None if empty else _sketch(found)})
            tokens.append(found)
            total += len(found)
            if total > 4_000_000:
                yield from emit(rows, tokens)
                rows, tokens, total = [], [], 0
        yield from emit(rows, tokens)

    return profile, fields


def _postings(size: int, percent: int, common: np.ndarray, held: np.ndarray):
    """One row for each neighbouring pair of prefix shingles; pairs of common ones carry the set's sketch and are dealt
    to tiles.

    ``common`` holds the common shingles, ``held`` the documents of each, both sorted by shingle.
    """
    rank = np.empty(len(common), np.uint64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(common), dtype=np.uint64)
    parts = -(-held // LIST_MEMBERS)
    recent = [f"before_{k}" for k in range(RECENT // 2)]          # two lists in each number
    # Short numbers and mostly missing sketches stand together, where shuffle files compress them best.
    fields = f"cell long, set_id long, group_id long, {' long, '.join(recent)} long, size int, place int, sketch binary"
    names = [f.split()[0] for f in fields.split(", ")]

    def postings(batches):
        columns: list[list] = [[] for _ in names]
        pending, seen = 0, set()
        for _, _, found in _sets(batches, size):
            if not len(found):
                continue
            set_id = _set_id(found)
            if len(found) < 2 or set_id in seen:     # single shingles link with copies only; a copy adds nothing
                continue
            seen.add(set_id)
            if len(seen) > 500_000:
                seen = set()
            order = found >> np.uint64(1)
            at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
            is_common = common[at] == found if len(common) else np.zeros(len(found), bool)
            order[is_common] = np.uint64(1 << 63) + rank[at[is_common]]
            length = min(2 * (100 - percent) * len(found) // 100 + 2, len(found))
            head = np.argpartition(order, length - 1)[:length] if length < len(found) else np.arange(len(found))
            head = head[np.argsort(order[head])]
            group = mix(np.array([mix(found[head]).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]
            cells, places = mix(found[head[:-1]]) + found[head[1:]], np.arange(length - 1)
            before = np.full((length - 1, RECENT), group.view(np.uint64).astype(np.uint32))
            for k in range(1, RECENT + 1):
                before[k:, k - 1] = cells[:-k].astype(np.uint32)
            before = before.view(np.int64)
            copies = np.ones(length - 1, np.int64)
            both = is_common[head[:-1]] & is_common[head[1:]]
            split = np.where(both, np.minimum(parts[at[head[:-1]]], parts[at[head[1:]]]) if len(common) else 1, 1)
            if (split > 1).any():
                out, own = [], []
                for k, n in enumerate(split):
                    mine = int(np.uint64(set_id.view(np.uint64)) % np.uint64(n))
                    tiles = [0] if n == 1 else [min(mine, x) * n + max(mine, x) for x in range(n) if x != mine]
                    out.append(mix(cells[k] + np.array(tiles, np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                    own.append(len(tiles))
                cells, copies = np.concatenate(out), np.array(own)
            else:
                cells = mix(cells)
            places, before = np.repeat(places, copies), np.repeat(before, copies, axis=0)
            sketched = np.repeat(both, copies)
            sketch = _sketch(found, SKETCH_BITS) if sketched.any() else None
            n = len(cells)
            for column, values in zip(columns, ((cells & LIST_NAME).view(np.int64), np.full(n, set_id), np.full(n, group), *before.T,
                                                np.full(n, len(found), np.int32), places.astype(np.int32))):
                column.append(values)
            columns[-1].extend(sketch if s else None for s in sketched)
            pending += n
            if pending > 50_000:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c)) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names)
                columns, pending = [[] for _ in names], 0
        if pending:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate(c)) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names)

    return postings, fields


def _near(percent: int, size_a, size_b, differ):
    """Whether sets of these sizes that differ in at least ``differ`` shingles may reach the threshold."""
    return (100 + percent) * differ <= (100 - percent) * (size_a + size_b)


def _bits(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def _meet(percent: int):
    """Pairs of sets that meet in a list and pass the filters.

    Lists of common shingles carry sketches: their pairs are compared at once and
    thinned to as few as connect the same sets (``sure``).
    """

    def near_pairs(rows: pa.Table):
        cell, group, set_id, size, place = (
            rows[c].to_numpy() for c in ("cell", "group_id", "set_id", "size", "place"))
        before = np.column_stack([rows[f"before_{k}"].to_numpy() for k in range(RECENT // 2)]).view(np.int32)
        order = np.lexsort((set_id, group, cell))
        order = order[run_starts(cell[order], group[order], set_id[order])]
        cell, group, set_id = cell[order], group[order], set_id[order]
        size, place, before = size[order].astype(np.int64), place[order].astype(np.int64), before[order]
        head = run_starts(cell, group)                     # the groups of each list
        members = np.diff(np.append(head, len(cell)))
        first = run_starts(cell[head])
        groups = np.diff(np.append(first, len(head)))
        # Each group meets itself and the later groups of its list.
        later = np.repeat(first + groups, groups) - np.arange(len(head))
        for part in portions(later, 1_000_000):
            x, y = ranges(np.arange(len(head))[part], later[part])
            x += part.start
            a, b = head[x], head[y]
            fits = (x != y) | (members[x] > 1) & (place[a] == 0)
            fits &= _near(percent, size[a], size[b], np.abs(place[a] - place[b]))
            fits &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            x, y, a, b = x[fits], y[fits], a[fits], b[fits]
            # Groups that also share a list shortly before this one have met there.
            met = np.zeros(len(x), bool)
            for k in range(RECENT):
                met |= (before[a, k, None] == before[b]).any(axis=1)
            fits = ~met | (x == y)
            x, y = x[fits], y[fits]
            for some in portions(members[x] * members[y], 200_000):
                of, inner = ranges(np.zeros(len(x[some]), np.int64), (members[x] * members[y])[some])
                of += some.start
                a, b = head[x[of]] + inner // members[y[of]], head[y[of]] + inner % members[y[of]]
                once = a < b
                yield order[a[once]], order[b[once]], set_id[a[once]], set_id[b[once]]

    def meet(batches):
        for rows in complete_runs(batches, "cell"):
            sketched = pc.is_valid(rows["sketch"])
            for sure in (False, True):
                some = rows.filter(sketched if sure else pc.invert(sketched))
                if some.num_rows < 2:
                    continue
                bits = _bits(some["sketch"].to_pylist()) if sure else None
                found = []
                for a, b, x, y in near_pairs(some):
                    if sure:
                        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                        size = some["size"].to_numpy().astype(np.int64)
                        near = _near(percent, size[a], size[b], differ)
                        x, y = forest(x[near], y[near])
                    found.append((np.minimum(x, y), np.maximum(x, y)))
                if found:
                    x, y = (np.concatenate(side) for side in zip(*found))
                    x, y = forest(x, y) if sure else (x, y)
                    yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(np.full(len(x), sure))],
                                                     ["a", "b", "sure"])

    return meet


def _screen(percent: int):
    """Drop pairs whose sketches differ too much."""

    def screen(batches):
        for batch in batches:
            sketches = [batch.column(c) for c in ("sketch_a", "sketch_b")]
            widths = np.column_stack([pc.binary_length(one).to_numpy() for one in sketches])
            for width in np.unique(widths, axis=0):
                same = pa.array((widths == width).all(axis=1))
                rows, least = batch.filter(same), int(width.min()) // 8
                # The wider sketch folds to the size of the other one.
                a, b = (np.bitwise_xor.reduce(_bits(rows.column(c).to_pylist()).reshape(rows.num_rows, -1, least), axis=1)
                        for c in ("sketch_a", "sketch_b"))
                differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
                near = _near(percent, rows.column("size_a").to_numpy(), rows.column("size_b").to_numpy(), differ)
                yield rows.select(["a", "b"]).filter(pa.array(near))

    return screen


def _shingle_rows(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("tile", pa.int64()), ("tokens", pa.binary())])

    def rows(batches):
        out, held = [], 0
        for batch, row, found in _sets(batches, size):
            out.append({"doc_id": batch.column("doc_id")[row].as_py(), "tile": batch.column("tile")[row].as_py(),
                        "tokens": found.tobytes()})
            held += found.nbytes
            if held > 4_000_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return rows


def _verify(percent: int):
    """Exact links within each tile, thinned to as many as connect the same documents."""

    def tiles(batches):
        for table in complete_runs(batches, "tile"):
            start = run_starts(table["tile"].to_numpy())
            for low, high in zip(start, [*start[1:], table.num_rows]):
                yield table.slice(low, high - low)

    def verify(batches):
        for rows in tiles(batches):
            doc_id, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
            sets = [np.frombuffer(rows["tokens"][int(i)].as_py(), np.uint64) for i in first]
            size = np.array([len(s) for s in sets])
            token = np.unique(np.concatenate(sets), return_inverse=True)[1]
            start = np.cumsum(size) - size
            mark = np.zeros(int(token.max()) + 1, np.int32)
            a, b = [], []
            for i in range(len(sets) - 1):
                own = token[start[i]: start[i] + size[i]]
                mark[own] = 1
                shared = np.add.reduceat(mark[token[start[i + 1]:]], start[i + 1:] - start[i + 1])
                mark[own] = 0
                linked = np.flatnonzero(100 * shared >= percent * (size[i] + size[i + 1:] - shared)) + i + 1
                a.append(np.full(len(linked), i))
                b.append(linked)
            if a:
                x, y = forest(doc_id[np.concatenate(a)], doc_id[np.concatenate(b)])
                if len(x):
                    yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["a", "b"])

    return verify


def ngram_join(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by word n-gram similarity.

    ``docs`` has doc_id (unique, not null) and text; other columns are ignored.
    Words are runs of non-blank characters with A-Z lower-cased. A document's set
    holds its distinct runs of ``size`` words, or all words as one when there are
    fewer. Documents link when 100 * intersection >= ``percent`` * union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. Null, empty and blank texts have no shingles and link with nothing;
    repeated texts always share a component; an empty table gives no rows.
    ``percent`` must be 70 or more.
    """
    if percent < 70:
        raise ValueError("prefixes of neighbouring pairs need a similarity of at least 70 %")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile, fields = _profile(size)
    found = kept(texts.mapInArrow(profile, fields), "ngram_sets")
    profiles = found.where("doc_id is not null")
    sets = (profiles.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
                 F.first("sketch").alias("sketch")))
    common = (found.where("token is not null").groupBy("token").agg(F.sum("held").alias("held"))
              .where(F.col("held") >= COMMON_FROM).orderBy(F.desc("held"), "token").limit(COMMON_TOKENS).toPandas())
    token = common["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)

    postings, fields = _postings(size, percent, token[order], common["held"].to_numpy(np.int64)[order])
    met = (texts.select("text", "doc_id").mapInArrow(postings, fields)
           .repartition("cell").sortWithinPartitions("cell")
           .mapInArrow(_meet(percent), "a long, b long, sure boolean")
           .groupBy("a", "b").agg(F.max("sure").alias("sure")))
    met = kept(met, "ngram_pairs")
    side = {end: sets.select(F.col("set_id").alias(end), F.col("size").alias(f"size_{end}"),
                             F.col("sketch").alias(f"sketch_{end}")) for end in "ab"}
    screened = (met.where("not sure").join(side["a"], "a").join(side["b"], "b")
                .mapInArrow(_screen(percent), "a long, b long"))
    near = connected_components(met.where("sure").select("a", "b").unionByName(screened), "a", "b")

    near = kept(near.join(sets.select("set_id", "doc_id", "size"), near.node == sets.set_id)
                .select("doc_id", "component", "size"), "ngram_candidates")
    weights = near.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("members") / LIST_MEMBERS, F.col("shingles") / VERIFY_SHINGLES))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    tiles = F.when(F.col("parts") == 1, F.array(F.col("component"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("own")),
        lambda x: F.xxhash64("component", F.least(x, F.col("own")), F.greatest(x, F.col("own")))))
    chosen = (near.join(weights.withColumn("parts", parts), "component").withColumn("own", own)
              .select("doc_id", F.explode(tiles).alias("tile")))
    links = (texts.join(bounded(chosen), "doc_id").mapInArrow(_shingle_rows(size), "doc_id long, tile long, tokens binary")
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_verify(percent), "a long, b long"))
    joined = connected_components(links, "a", "b")

    # Only sets with copies or links change anything; the others are their own component.
    moved = (profiles.where("n_shingles > 0").groupBy("set_id")
             .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .join(joined, F.col("first_id") == joined.node, "left")
             .where("copies > 1 or component is not null")
             .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    return (profiles.join(moved, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that an n-gram group already holds under a smaller doc_id."""
    copies = kept(ngram_join(docs, size, percent).where("doc_id <> component_id").select("doc_id"), "ngram_copies")
    return docs.join(bounded(copies), "doc_id", "left_anti").select(docs.columns)


def document_ngram_components(spark, base_dir: str) -> DataFrame:
    """All documents, linked at 90 % similarity of their three-word shingles."""
    return ngram_join(documents(spark, base_dir), size=3, percent=90)
