"""A proto3 wire codec for whole columns of string, int64, double and bool fields, nested messages and repeated fields.

Used by Arrow-batch tasks (``mapInArrow``).  A message spec is a list of
``(name, kind)`` in field-number order, numbered from 1; ``kind`` is a scalar
type name, a nested spec (list) or ``("repeated", kind)``.  Fields are
written in number order, a scalar at its default is omitted, int64 is a
varint (negative values take ten bytes), double is 8 little-endian bytes, a
string is its length-prefixed UTF-8, a nested message is its length-prefixed
encoding, repeated numbers are packed and repeated strings or messages are
written one element at a time.

All rows of a batch are encoded and decoded together: a field is one run of
bytes with a length per row (:data:`Pieces`), and a message interleaves its
fields' pieces row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIRE_VARINT, WIRE_64BIT, WIRE_LEN, WIRE_32BIT = 0, 1, 2, 5
SCALARS = {"string": pa.string(), "int64": pa.int64(), "double": pa.float64(), "bool": pa.bool_()}
DEFAULTS = {"string": "", "int64": 0, "double": 0.0, "bool": False}
SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)

#: Bytes of all rows behind each other, and how many belong to each row.
Pieces = tuple[np.ndarray, np.ndarray]


def varint_size(v: int) -> int:
    """Bytes that a varint takes."""
    return 10 if v < 0 else max(1, -(-v.bit_length() // 7))


def _is_repeated(kind) -> bool:
    return isinstance(kind, tuple) and kind[0] == "repeated"


def arrow_type(kind) -> pa.DataType:
    if _is_repeated(kind):
        return pa.list_(arrow_type(kind[1]))
    if isinstance(kind, list):
        return pa.struct([(name, arrow_type(k)) for name, k in kind])
    return SCALARS[kind]


def _ends(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals: where each row's bytes begin, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all bytes of the given spans, one span behind the other."""
    return np.repeat(starts - _ends(lengths)[:-1], lengths) + np.arange(int(lengths.sum()))


# ------------------------------------------------------------------- encoding

def _varints(values: np.ndarray, present: np.ndarray | None = None) -> Pieces:
    groups = values.astype(np.int64).view(np.uint64)[:, None] >> SHIFTS
    sizes = np.maximum((groups > 0).sum(axis=1), 1)
    more = np.arange(10) < sizes[:, None] - 1
    data = (groups & np.uint64(0x7F)).astype(np.uint8) | (more * np.uint8(0x80))
    if present is not None:
        sizes = np.where(present, sizes, 0)
    return data[np.arange(10) < sizes[:, None]], sizes


def _interleaved(parts: Sequence[Pieces], rows: int) -> Pieces:
    """Per row, its bytes of every part in turn."""
    lengths = sum((p[1] for p in parts), np.zeros(rows, dtype=np.int64))
    out, at = np.empty(int(lengths.sum()), dtype=np.uint8), _ends(lengths)[:-1]
    for data, sizes in parts:
        out[_spans(at, sizes)] = data
        at = at + sizes
    return out, lengths


def _tagged(number: int, wire: int, body: Pieces, present: np.ndarray) -> list[Pieces]:
    """Tag, length where the wire type has one, and body of the rows that have the field."""
    tag = _varints(np.full(len(present), number << 3 | wire), present)
    return [tag, _varints(body[1], present), body] if wire == WIRE_LEN else [tag, body]


def _texts(column: pa.Array) -> Pieces:
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    ends = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    held = filled.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[ends[0]:ends[-1]] if held and held.size else np.empty(0, dtype=np.uint8)
    return data, np.diff(ends)


def _numbers(column: pa.Array, kind: str, keep_defaults: bool) -> Pieces:
    values = pc.fill_null(column, DEFAULTS[kind]).to_numpy(zero_copy_only=False)
    present = np.ones(len(values), dtype=bool) if keep_defaults else values != 0
    if kind == "double":
        return values[present].astype("<f8").view(np.uint8), present * 8
    return _varints(values, present)


def _field(number: int, kind, column: pa.Array) -> list[Pieces]:
    if _is_repeated(kind):
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        items, inner = column.flatten(), kind[1]
        by_item = isinstance(inner, list) or inner == "string"
        if by_item:
            body = _message(items, inner) if isinstance(inner, list) else _texts(items)
            body = _interleaved(_tagged(number, WIRE_LEN, body, np.ones(len(items), dtype=bool)), len(items))
        else:
            body = _numbers(items, inner, keep_defaults=True)
        of_row = body[0], np.diff(_ends(body[1])[_ends(counts)])
        return [of_row] if by_item else _tagged(number, WIRE_LEN, of_row, counts > 0)
    if isinstance(kind, list):
        body, present = _message(column, kind), column.is_valid().to_numpy(zero_copy_only=False)
        return _tagged(number, WIRE_LEN, body, present)
    if kind == "string":
        body = _texts(column)
        return _tagged(number, WIRE_LEN, body, body[1] > 0)
    body = _numbers(column, kind, keep_defaults=False)
    return _tagged(number, WIRE_64BIT if kind == "double" else WIRE_VARINT, body, body[1] > 0)


def _message(column: pa.StructArray, spec: Sequence[tuple[str, object]]) -> Pieces:
    fields = column.flatten()  # a null message has null fields
    parts = [p for number, ((_, kind), f) in enumerate(zip(spec, fields), start=1) for p in _field(number, kind, f)]
    return _interleaved(parts, len(column))


def _byte_array(pieces: Pieces, kind: pa.DataType) -> pa.Array:
    ends = _ends(pieces[1]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(pieces[0]))])


def encode_columns(messages: pa.StructArray, spec: Sequence[tuple[str, object]]) -> pa.Array:
    """The bytes of every message."""
    return _byte_array(_message(messages, spec), pa.binary())


# ------------------------------------------------------------------- decoding

def _read_varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varints that begin at ``at`` (as unsigned numbers), and where each ends; ``data`` has ten bytes to spare."""
    window = data[at[:, None] + np.arange(10)]
    sizes = np.argmax(window < 0x80, axis=1) + 1
    groups = (window & 0x7F).astype(np.uint64) << SHIFTS
    return np.where(np.arange(10) < sizes[:, None], groups, np.uint64(0)).sum(axis=1, dtype=np.uint64), at + sizes


def _read_doubles(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one unsigned number."""
    return np.ascontiguousarray(data[at[:, None] + np.arange(8)]).view("<u8").ravel()


def _scan(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``row, number, wire, value, length`` of every field, each row's in its own order.

    All rows advance together by one field a turn.  ``value`` is the number as
    it stands on the wire, or where a length-prefixed field begins.
    """
    rows, found = np.arange(len(at)), [np.empty((5, 0), dtype=np.uint64)]
    while len(rows := rows[at[rows] < ends[rows]]):
        key, place = _read_varints(data, at[rows])
        wire = key & np.uint64(7)
        if not np.isin(wire, (WIRE_VARINT, WIRE_64BIT, WIRE_LEN, WIRE_32BIT)).all():
            raise ValueError(f"unsupported wire types among {np.unique(wire).tolist()}")
        value, after = _read_varints(data, place)
        long, length = wire == WIRE_LEN, np.zeros(len(rows), dtype=np.uint64)
        length[long], value[long] = value[long], after[long]
        fixed = wire == WIRE_64BIT
        value[fixed] = _read_doubles(data, place[fixed])
        at = at.copy()
        at[rows] = np.select([fixed, wire == WIRE_32BIT], [place + 8, place + 4], after + length.astype(np.int64))
        found.append(np.stack([rows.astype(np.uint64), key >> np.uint64(3), wire, value, length]))
    return np.concatenate(found, axis=1)


def _as_kind(raw: np.ndarray, kind: str) -> pa.Array:
    raw = np.ascontiguousarray(raw)
    return pa.array(raw.view(np.float64) if kind == "double" else raw != 0 if kind == "bool" else raw.view(np.int64), SCALARS[kind])


def _spanned(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kind) -> pa.Array:
    """Texts or messages from where their bytes stand."""
    if kind == "string":
        return _byte_array((data[_spans(starts, lengths)], lengths), pa.string())
    return _decoded(data, starts, starts + lengths, kind)


def _unpacked(data: np.ndarray, rows: np.ndarray, wire: np.ndarray, value: np.ndarray, length: np.ndarray,
              kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Row and wire value of every element of repeated numbers, packed or written one at a time."""
    packed = wire == WIRE_LEN
    sizes = np.where(packed, length, 1)
    of_field = np.repeat(np.arange(len(rows)), sizes)
    places = _spans(np.where(packed, value, 0).astype(np.int64), sizes)
    alone = ~packed[of_field]
    if kind == "double":
        first = alone | ((places - value[of_field].astype(np.int64)) % 8 == 0)
    else:  # an element begins behind a byte that ends one
        first = alone | (places == value[of_field].astype(np.int64)) | (data[places - 1] < 0x80)
    of_field, places, alone = of_field[first], places[first], alone[first]
    raw = _read_doubles(data, places) if kind == "double" else _read_varints(data, places)[0]
    return rows[of_field], np.where(alone, value[of_field], raw)


def _decoded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spec: Sequence[tuple[str, object]]) -> pa.StructArray:
    row, number, wire, value, length = _scan(data, starts, ends)
    row, length, columns = row.astype(np.int64), length.astype(np.int64), []
    for field, (_, kind) in enumerate(spec, start=1):
        here = np.flatnonzero(number == field)
        if _is_repeated(kind):
            here = here[np.argsort(row[here], kind="stable")]
            rows, inner = row[here], kind[1]
            if isinstance(inner, list) or inner == "string":
                items = _spanned(data, value[here].astype(np.int64), length[here], inner)
            else:
                rows, raw = _unpacked(data, rows, wire[here], value[here], length[here], inner)
                items = _as_kind(raw, inner)
            counts = np.bincount(rows, minlength=len(starts))
            columns.append(pa.ListArray.from_arrays(pa.array(_ends(counts).astype(np.int32)), items))
            continue
        last, size = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
        last[row[here]], size[row[here]] = value[here], length[here]  # of repeated fields the last counts
        columns.append(_spanned(data, last.astype(np.int64), size, kind) if isinstance(kind, list) or kind == "string"
                       else _as_kind(last, kind))
    return pa.StructArray.from_arrays(columns, [name for name, _ in spec])


def decode_columns(encoded: pa.Array, spec: Sequence[tuple[str, object]]) -> pa.StructArray:
    """The messages of a binary column; absent fields read back as their defaults."""
    data, lengths = _texts(encoded.cast(pa.binary()))
    ends = _ends(lengths)
    return _decoded(np.concatenate([data, np.zeros(10, dtype=np.uint8)]), ends[:-1], ends[1:], spec)


# -------------------------------------------------------------- single messages

def encode(values, spec: Sequence[tuple[str, object]]) -> bytes:
    """Bytes of one message; ``values`` is a sequence in spec order or a dict by name."""
    if not isinstance(values, dict):
        values = {name: v for (name, _), v in zip(spec, values)}
    return encode_columns(pa.array([values], arrow_type(list(spec))), spec)[0].as_py()


def decode(data: bytes, spec: Sequence[tuple[str, object]]) -> list:
    """Field values of one message in spec order."""
    return list(decode_columns(pa.array([data], pa.binary()), spec)[0].as_py().values())


def encode_batches(batches: Iterator[pa.RecordBatch], spec: Sequence[tuple[str, object]],
                   keep: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Per Arrow batch: kept columns, bytes, decoded fields and the re-encode check."""
    names = [n for n, _ in spec]
    for batch in batches:
        messages = pa.StructArray.from_arrays([batch.column(n).cast(arrow_type(k)) for n, k in spec], names)
        encoded = encode_columns(messages, spec)
        decoded = decode_columns(encoded, spec)
        arrays = [batch.column(k) for k in keep] + [encoded, *decoded.flatten(),
                                                    pc.equal(encode_columns(decoded, spec), encoded)]
        yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "proto", *[f"decoded_{n}" for n in names], "reencoded_equal"])
