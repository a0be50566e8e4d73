"""Record-by-record reference decoders for the binary formats, used to verify the bulk decoders."""

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

SYNC_MARKER = b"\xa3\x95"
STRUCT_FORMATS = dict(
    zip("bhiqBMHIQfdcCeELnNZa", [*"bhiqBBHIQfdhHiIi", "4s", "16s", "64s", "64s"])
)


def flight_value(code: str, raw: bytes | float) -> object:
    if code == "a":
        return list(struct.unpack("<32h", raw))
    if code in "nNZ":
        text = raw.split(b"\0")[0]
        return text.decode(
            "utf-8" if text.decode(errors="ignore").encode() == text else "latin-1"
        )
    if code in "cCeEL":
        return raw / (1e7 if code == "L" else 100)
    return float(raw) if raw >= 2**63 else raw


def flight_messages(data: bytes) -> list[tuple[str, int | None, dict, int]]:
    """Return (msg_type, time_us, fields, length) for each record."""
    layouts = {128: (89, "FMT", "BBnNZ", "Type,Length,Name,Format,Columns")}

    def find_record_end(offset: int) -> int | None:
        if (
            data[offset : offset + 2] == SYNC_MARKER
            and offset + 2 < len(data)
            and data[offset + 2] in layouts
        ):
            return (
                end
                if (end := offset + layouts[data[offset + 2]][0]) <= len(data)
                else None
            )

    def ends_at_sync_or_eof(offset: int) -> bool:
        return find_record_end(offset) is not None and SYNC_MARKER.startswith(
            data[find_record_end(offset) :][:2]
        )

    def is_intact(offset: int) -> bool:
        end = find_record_end(offset)
        return (
            end is not None
            and set(data[end - 1 : end + 2]) != {255}
            and not any(map(ends_at_sync_or_eof, range(offset + 1, end)))
        )

    messages, offset, last_end, time_us, boot_time_us = [], 0, 0, None, None
    while offset < len(data):
        if not (
            ends_at_sync_or_eof(offset) or offset == last_end and is_intact(offset)
        ):
            offset += 1
            continue
        length, name, codes, columns = layouts[data[offset + 2]]
        values = struct.unpack_from(
            "<" + "".join(map(STRUCT_FORMATS.get, codes)), data, offset + 3
        )
        fields = dict(zip(columns.split(","), map(flight_value, codes, values)))
        if (
            data[offset + 2] == 128
            and fields["Type"] != 128
            and fields["Name"]
            and set(fields["Format"]) <= set(STRUCT_FORMATS)
        ):
            names = fields["Columns"].split(",")
            size = struct.calcsize(
                "<" + "".join(map(STRUCT_FORMATS.get, fields["Format"]))
            )
            if (
                all(names)
                and len(set(names)) == len(names) == len(fields["Format"])
                and size + 3 == fields["Length"]
            ):
                layouts[fields["Type"]] = tuple(fields.values())[1:]
        for key, us_per_unit in (("TimeMS", 1000), ("TimeUS", 1)):
            time_us = (
                us_per_unit * fields[key]
                if isinstance(fields.get(key), int)
                else time_us
            )
        if (
            name == "GPS"
            and boot_time_us is None
            and fields.get("GWk")
            and time_us is not None
        ):
            boot_time_us = (
                (315_964_782 + 604_800 * fields["GWk"]) * 10**6
                + 1000 * fields["GMS"]
                - time_us
            )
        messages.append((name, time_us, fields, length))
        offset = last_end = offset + length
    return [
        (name, None if time_us is None else time_us + (boot_time_us or 0), *rest)
        for name, time_us, *rest in messages
    ]


def decode_container_messages(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield (log_time_ns, publish_time_ns, payload) for each message in a record stream and its valid chunks."""
    offset = 0
    while offset + 9 <= len(data):
        opcode, length = struct.unpack_from("<BQ", data, offset)
        body = data[offset + 9 :][:length]
        offset = offset + 9 + length
        if opcode == 2 or len(body) < length:
            return
        if (
            opcode == 5
            and length >= 22
            and max(timestamps := struct.unpack_from("<QQ", body, 6)) < 2**63
        ):
            yield *timestamps, body[22:]
        if opcode == 6:
            size, checksum, codec_name_length = struct.unpack_from("<QII", body, 16)
            codec = body[32 : 32 + codec_name_length].decode()
            records = body[40 + codec_name_length :]
            try:
                records = (
                    pa.decompress(records, size, codec, asbytes=True)
                    if codec
                    else records
                )
            except (OSError, ValueError):
                continue
            if (
                codec in ("", "lz4", "zstd")
                and len(records) == size
                and checksum in (0, zlib.crc32(records))
            ):
                yield from decode_container_messages(records)
