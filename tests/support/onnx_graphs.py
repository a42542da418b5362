"""Writes minimal ONNX models so the adapters can be tested without weights or the ``onnx`` package.

The numeric tags are field numbers from the ONNX protobuf schema.
"""

from pathlib import Path

import numpy as np

from tests.support.data import write_file

_ELEMENT_TYPES = {"float32": 1, "int64": 7}


def write_model(
    folder: Path,
    inputs: dict[str, str],
    constants: dict[str, np.ndarray],
    nodes: list[tuple],
) -> None:
    """Write ``model.onnx``. Each node is ``(output, operator, *inputs)``; the last node produces the model output."""
    graph = _encode_message(
        *[(1, _encode_node(*node)) for node in nodes],
        (2, "test"),
        *[(5, _encode_tensor(name, array)) for name, array in constants.items()],
        *[
            (11, _encode_value_info(name, element_type))
            for name, element_type in inputs.items()
        ],
        (12, _encode_value_info(nodes[-1][0], "float32")),
    )
    write_file(
        folder / "model.onnx",
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17)))),
    )


def _encode_node(output: str, operator: str, *inputs: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, operator))


def _encode_tensor(name: str, array: np.ndarray) -> bytes:
    dims = [(1, size) for size in array.shape]
    return _encode_message(
        *dims, (2, _ELEMENT_TYPES[array.dtype.name]), (8, name), (9, array.tobytes())
    )


def _encode_value_info(name: str, element_type: str) -> bytes:
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _ELEMENT_TYPES[element_type]))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
