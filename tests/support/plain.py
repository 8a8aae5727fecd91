"""Python reference implementations, written for clarity and independent of the library's parsers."""

import datetime as dt
import json
import re
from dataclasses import dataclass
from fractions import Fraction
from statistics import fmean, pstdev
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tabloom.functions.text import MISSING_MARKERS

CSV_HEADER = ("id", "room_id/id", "noted_date", "temp", "out/in")
PET_SCALAR_FIELDS = ("birthYear", "name", "photo", "species")


def null_if_missing(text):
    return None if text in MISSING_MARKERS else text


def number(text):
    if text is None or set(text.strip(" \t")) - set("0123456789+-.eE"):
        return None
    try:
        value = float(text)
        # Values on either side of the limit can round to the same double, so compare exactly.
        magnitude = abs(Fraction(text) if abs(value) == 1e18 else value)
        return value if magnitude < 10**18 else None
    except ValueError:
        return None


def parse_timestamp(text):
    match = re.fullmatch(
        r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})", text or "", re.ASCII
    )
    if match is None:
        return None
    day, month, year, hour, minute = map(int, match.groups())
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def percentile(values, p):
    if not values:
        return None
    ordered = sorted(values)
    index, fraction = divmod((len(ordered) - 1) * Fraction(str(p)), 1)
    return ordered[index] + float(fraction) * (
        ordered[index + bool(fraction)] - ordered[index]
    )


def rank_top_and_bottom_k(means, kinds, k=5):
    """Return ``(kind, rank, key)`` for the top and bottom ``k`` entries in a dict of means."""
    rankings = []
    for kind, sign in zip(kinds, (-1, 1)):
        sort_keys = [
            (mean is None, sign * round(mean or 0, 9), key)
            for key, mean in means.items()
        ]
        rankings += [
            (kind, rank, key) for rank, (*_, key) in enumerate(sorted(sort_keys)[:k], 1)
        ]
    return rankings


def sigma_clip(values):
    """Apply iterative 3-sigma clipping and return ``(total, retained, rounds, mean, min, max)``."""
    retained, rounds = values, 0
    while True:
        mean, threshold = fmean(retained), 3 * pstdev(retained) + 1e-9
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                rounds,
                mean,
                min(retained),
                max(retained),
            )
        retained, rounds = inliers, rounds + 1


def fit_day_effects(rows):
    """Fit day and room fixed effects to ``(room, day, value)`` rows by dense least squares.

    Returns ``(day, row_count, mean, adjusted_mean)`` for each day. Minimizing the row-weighted
    norm makes the room offsets sum to zero over the rows of each connected component.
    """
    if not rows:
        return []
    rooms, days, values = (np.array(column) for column in zip(*rows))
    category_codes = (
        np.unique(column, return_inverse=True)[1] for column in (rooms, days)
    )
    room_one_hot, day_one_hot = (
        np.eye(codes.max() + 1)[codes] for codes in category_codes
    )
    day_weights = (day_one_hot / day_one_hot.sum(0)).T
    scaled_rooms = room_one_hot / np.sqrt(room_one_hot.sum(0))
    centred = [
        matrix - day_one_hot @ (day_weights @ matrix)
        for matrix in (scaled_rooms, values)
    ]
    offsets = scaled_rooms @ np.linalg.lstsq(*centred, rcond=1e-9)[0]
    counts = day_one_hot.sum(0).astype(int)
    columns = (
        np.unique(days),
        counts,
        day_weights @ values,
        day_weights @ (values - offsets),
    )
    return list(zip(*(column.tolist() for column in columns)))


def parse_csv(body):
    """Parse CSV text into records one character at a time, or return None on invalid quoting."""
    records = []
    fields = []
    buffer = []
    state = "start"
    for token in [*re.findall(r"\r\n|.", body.removeprefix("\ufeff"), re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            if token == '"':
                state = "closed"
            else:
                buffer.append(token)
        elif token in (",", "\n", "\r\n", None):
            if token == "," or fields or state != "start":
                fields.append("".join(buffer))
            if token != "," and fields:
                records.append(fields)
                fields = []
            buffer, state = [], "start"
        elif token == '"' and state != "bare":
            buffer += ['"'] if state == "closed" else []
            state = "quoted"
        elif state == "closed":
            return None
        else:
            buffer.append(token)
            state = "bare"
    return records


def parse_sensor_file(body):
    """Return the header and the records as dicts, or None if the file is invalid."""
    header, *rows = parse_csv(body) or [[]]
    if set(CSV_HEADER) - set(header) or len(set(header)) < len(header):
        return None
    if any(len(row) > len(header) for row in rows):
        return None
    return header, [dict(zip(header, row)) for row in rows]


@dataclass(frozen=True)
class JsonNumber:
    spelling: str


MALFORMED = object()


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def json_scalar_to_text(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return value.spelling if isinstance(value, JsonNumber) else value or ""


def is_pet(value):
    if not isinstance(value, dict) or not isinstance(
        value.get("favFoods"), list | None
    ):
        return False
    leaves = [*map(value.get, PET_SCALAR_FIELDS), *(value.get("favFoods") or [])]
    return not any(isinstance(leaf, dict | list) for leaf in leaves)


def parse_pet_file(body):
    """Return ``(status, pets)`` for a JSON file; ``pets`` is None if the file is rejected."""
    root = parse_json(body)
    if root is MALFORMED:
        return "malformed", None
    if isinstance(root, dict) and isinstance(root.get("pets"), list | None):
        pets = root.get("pets") or []
        if all(map(is_pet, pets)):
            return "accepted", pets
    return "wrong_shape", None


def get_favorite_foods(pet):
    return [json_scalar_to_text(food) for food in pet.get("favFoods") or []]


def flatten_pet(pet):
    """``(food_no, birth_year, fav_food, name, photo, species)`` for each flat row of a pet."""
    birth_year, *other_fields = (
        json_scalar_to_text(pet.get(name)) for name in PET_SCALAR_FIELDS
    )
    foods = list(enumerate(get_favorite_foods(pet), 1)) or [(0, "")]
    return [(food_no, birth_year, food, *other_fields) for food_no, food in foods]


def parse_xml_root(body):
    try:
        return minidom.parseString(body).documentElement
    except ExpatError:
        return None


def get_child_elements(element):
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def get_leading_text(element):
    text_parts = []
    for node in element.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            break
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text_parts.append(node.data)
    return "".join(text_parts).strip()


def walk_elements_with_paths(root):
    """Yield ``(element, path)`` for every element in document order."""
    stack = [(root, f"/{root.tagName}[1]")]
    while stack:
        element, path = stack.pop()
        yield element, path
        children = get_child_elements(element)
        tags = [child.tagName for child in children]
        for index in reversed(range(len(children))):
            step = f"{tags[index]}[{tags[: index + 1].count(tags[index])}]"
            stack.append((children[index], f"{path}/{step}"))


def cell_settings(child):
    """Extract the ``(name, value)`` pairs from one child of a food element."""
    match child.tagName, get_child_elements(child):
        case "calories", _:
            return [
                (f"calories_{name}", child.getAttribute(name))
                for name in ("total", "fat")
            ]
        case tag, [] if tag not in ("vitamins", "minerals"):
            return [(tag, get_leading_text(child))]
        case tag, members:
            return [
                (f"{tag}_{member.tagName}", get_leading_text(member))
                for member in members
            ]


def find_food_elements(body):
    """Return the food elements below the root, or None if the XML is malformed."""
    root = parse_xml_root(body)
    if root is None:
        return None
    descendants = [element for element, _ in walk_elements_with_paths(root)][1:]
    return [element for element in descendants if element.tagName == "food"]


def parse_food_file(body):
    """Return the ``(name, value)`` pairs for each food, or None if the XML is malformed."""
    foods = find_food_elements(body)
    return foods and [
        sum(map(cell_settings, get_child_elements(food)), []) for food in foods
    ]
