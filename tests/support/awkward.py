"""Synthetic edge-case rows for every input format, many of them deliberately malformed."""

import datetime as dt
from decimal import Decimal

EARLY = dt.datetime(2023, 11, 5, 1, 30)
LATE = dt.datetime(2024, 3, 10, 2, 30)
HEADER = "id,room_id/id,noted_date,temp,out/in"

CSV_BODIES = [
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"\ufeff\n{HEADER}\r\n\r\n007,A,30-03-2024 09:30,21.00000000005,In\r\n",
    f'{HEADER}\n"a,1","two\r\nlines\nhere",29-3-2024 9:05,"+2.1e1"," IN "\n"NA","",,,\n',
    f'{HEADER}\n#1,say "hi",30-03-2024 10:00,21,in\nback\\,"""",30-03-2024 10:00,21.5,in',
    f'{HEADER}\nshort\n \n""\nlone\rreturn,A\n',
    '"temp","out/in",id,noted_date,room_id/id,Temp,a.b,`c`,\n20,in,x,01-01-2024 00:00,A,1,NA, ,z\n',
    f"{HEADER},unused\n",
    f"{HEADER}\n1,A,31-02-2024 09:30,84F,out\n2,A,01-01-2024 24:00,20,in\n3,A,,1e18,in\n",
    f"{HEADER}\n1,A,01-01-2024 00:00,20,in\n2,A,01-01-2024 00:00, ,out\n",
    f"{HEADER}\n1,A,01-01-2024 00:00,20,in,\n",
    f'{HEADER}\n1,"A"B,01-01-2024 00:00,20,in\n2,A,01-01-2024 00:00,20,in\n',
    f'{HEADER}\n1,A,01-01-2024 00:00,20,"in',
    f'{HEADER}\n1,"A" ,01-01-2024 00:00,20,in\n',
    f"{HEADER},id\n",
    "ID,room_id/id,noted_date,temp,out/in\n",
    HEADER.replace(",", ";"),
    f'{HEADER}\nlong,"{'x""' * 30_000}",30-03-2024 11:00,21,in\n',
]

PETS = [
    "{}",
    '{"name": 1.50, "species": true, "birthYear": -0, "photo": 1E+2,'
    ' "favFoods": [1e2, false, null]}',
    '{"name": "=x=", "species": "{\\"a\\": 1}", "photo": "[1]", "favFoods": ["", "=", "true="]}',
    '{"name": "a", "name": "b", "Name": "c", "favFoods": "x", "favFoods": ["y", "y"], "photo": []'
    ', "photo": null}',
    '{"n\\u0061me": "\\ud83d\\ude00 \\"q\\" \\\\", "birthYear": "0042",'
    ' "favFoods": ["a\\nb", "c\\r\\nd"]}',
    '{"name" :"#1" , "birthYear": 12345, "species": " Feline\\u00a0",'
    ' "favFoods": [" TUNA ", "tuna"]}',
    '{"birthYear": 2020.0, "favFoods": [], "a.b": 1,'
    ' "a": {"b": 2, "c": {"d": [[1], [2, {"e": 3}]]}}}',
    '{"birthYear": "2020\\n", "favFoods": null, "a_b": 12345678901234567890123.10,'
    ' "": {}, "row_key": 1}',
    '{"favFoods": ["\\u0130", "\\u039f\\u03a3"], "species": "\\u001c"}',
    '{"name": {"first": "a"}}',
    '{"favFoods": [["a"]]}',
    '{"favFoods": ""}',
    '{"favFoods": 0}',
    '{"favFoods": {}}',
    "null",
    '"{}"',
    "[{}]",
    '{"name": NaN}',
    "{'name': 'a'}",
    '{"name": 01}',
    '{"name": 1.}',
    '{1: "a"}',
    '{"name": "a",}',
    '{"name": "tab\there"}',
    '{"other": "\\x41"}',
    '{"name": "a\\1}',
]

JSON_BODIES = [
    *(f'{{"pets": [{pet}]}}' for pet in PETS),
    "",
    " {} \r\n",
    "{} {}",
    "{},{}",
    '{},""]',
    "{}]",
    "{} x",
    "\ufeff{}",
    "[]",
    "null",
    "17",
    '""',
    '{"pets": null}',
    '{"pets": {}}',
    '{"pets": "[]"}',
    '{"Pets": 1, "pets": 2, "pets": [{"name": "last"}]}',
    '{"pets": [{"name": "sound"}, 3]}',
]

_MACRONUTRIENTS_XML = "<total-fat>2</total-fat><carb>10</carb><protein>3</protein>"

XML_BODIES = [
    "",
    "<food><name>the root is no food</name></food>",
    "<n><food/><food></food><Food><name>other case</name></Food></n>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><n><food><name> Crème&#160;</name></food></n>',
    "\ufeff<n><food><name>a<!-- c -->b<?pi x?><![CDATA[<&>]]>&amp;</name></food></n>",
    "<n><food><name>outer</name><food><name>inner</name><mfr> M </mfr></food></food></n>",
    '<n><food><calories total=" 1 " fat="2">x<y/></calories><calories total="3"/></food></n>',
    '<n><food><calories total=" 70\t"/><mfr>M</mfr><name>a</name><name/></food></n>',
    "<n><food><vitamins_a>1</vitamins_a><vitamins><a>2</a></vitamins>"
    "<minerals>x</minerals></food></n>",
    "<n><food><vitamins><a>1</a><c>5</c></vitamins><vitamins><c/></vitamins>"
    "<vitamins_a>trace</vitamins_a></food></n>",
    '<n><food id="7"><_n>a</_n><g k="1">t<x>u<y>1</y>tail</x></g>'
    "<Name>b</Name><name>c</name></food></n>",
    "<n><food><file_id>1</file_id><part>2</part><a.b>3</a.b><a>4</a>"
    "<a-b>5</a-b><é>6</é></food></n>",
    '<n xmlns:v="urn:made-up"><food v:k="1"><v:tag>one\ntwo, "three"</v:tag></food></n>',
    f"<n><food>{_MACRONUTRIENTS_XML}<sodium>1e3</sodium><fiber>n/a</fiber></food>"
    "<daily-values><carb>300</carb><protein>50</protein><sodium>0</sodium></daily-values>"
    "<daily-values><carb> 200 <x/></carb><protein>lots</protein></daily-values>"
    "<aisle><daily-values><total-fat>65</total-fat></daily-values></aisle></n>",
    "<n><food><total-fat>0</total-fat><carb>0</carb><protein>0</protein></food></n>",
    "<n><food><total-fat>-9</total-fat><carb>1</carb><protein>10</protein></food></n>",
    f"<n>{'<a>' * 1200}<food><name>deep</name></food>{'</a>' * 1200}</n>",
    "<n><food><name>sound</name></food></n> trailing",
    "<n><food><name>a & b</name></food></n>",
    "<n><food></n>",
]

_READINGS = [
    ("007", "Made-up", "8-2-2024 9:05", " -1.5\t", "\t In\n"),
    ("007", "Made-up", "08-02-2024 09:05", "-15e-1", "in"),
    ("7", "Made-up ", "09-02-2024 09:05", ".5", "\x1cIN\u3000"),
    ("zero", "Made-up", "09-02-2024 09:05", "-0", "in"),
    ("zero", "Made-up", "09-02-2024 09:05", "0e99", "in"),
    ("gap", "Made-up", "10-02-2024 09:06", "7.", "inside"),
    ("clock change", "Made-up", "10-03-2024 02:30", "21.00000000005", "in"),
    ("clock change", None, "10-03-2024 02:30", None, None),
    ("#1", 'two\r\n"lines"', "05-11-2023 01:30", "21", "in"),
    ("pair", "Two readings", "01-01-2024 00:00", "10", "in"),
    ("pair", "Two readings", "NA", "20", "in"),
    ("alone", "Unlinked", "01-06-2030 00:00", "21", "in"),
    ("no temp", "Made-up", "02-06-2030 00:00", "1.#QNAN", " "),
    ("bad", "Made-up", "31-02-2024 09:30", "84F", "in"),
    ("bad", "Made-up", "01-01-2024 00:00\n", "20", "in"),
    ("bad", "Made-up", "01-01-0000 00:00", "20", "in"),
    ("bad", "Made-up", "01-01-2024 00:00", "1e18", "in"),
    ("bad", "Made-up", "01-01-2024 00:00", "Infinity", "out"),
    ("bad", "Made-up", "01-01-2024 00:00", "20\n", "out"),
    (None, None, None, None, None),
]

_FEED_ROWS = [
    ("007", " Made-up ", "2024-03-28", "20.00000000005", "In "),
    ("007", "Made-up", "2024-03-28", "-20.00000000005", "in"),
    ("twice", "Made-up", "2024-02-29", "+2.1e1", "in"),
    ("twice", "Made-up", "2024-02-29", "21", "in"),
    ("moved", "<NA>", "NA", "1e-400", None),
    ("N/A", "Made-up", "2031-01-01", "nan", ""),
]

_STORED_ROWS = [
    ("twice", "Made-up", dt.date(2024, 2, 29), Decimal(21), "in"),
    ("moved", "Made-up", dt.date(2020, 1, 1), Decimal("0.0000000001"), "in"),
    ("#1", 'two\r\n"lines"\n', dt.date(2024, 3, 27), Decimal(100), "NA"),
    ("", " a\rb\\", dt.date(2024, 3, 28), Decimal(0), " "),
    (None, None, None, None, None),
]


def _make_file_rows(bodies: list[str]) -> list[tuple]:
    """Build file rows in pairs that share a path, with either different or tied arrival times."""
    arrival_times = [EARLY, LATE, LATE, LATE, LATE, EARLY]
    return [
        (
            -1 - index,
            f"made-up/{index // 2}",
            arrival_times[index % len(arrival_times)],
            body,
        )
        for index, body in enumerate(bodies)
    ]


ROWS = {
    "sensor_readings": [
        (*fields, timestamp) for fields in _READINGS for timestamp in (EARLY, LATE)
    ],
    "sensor_csv_files": _make_file_rows(CSV_BODIES),
    "clean_feed": _FEED_ROWS,
    "stored_readings": _STORED_ROWS,
    "load_runs": [(13, dt.date(2024, 3, 20), "Full")],
    "run_batches": [
        (run_id, *fields) for fields in _FEED_ROWS for run_id in (2, 13, 99)
    ],
    "pet_files": _make_file_rows(JSON_BODIES),
    "pet_lines": [
        (-1 - n, LATE, body) for n, body in enumerate([*PETS, "", " ", "{} {}", "{},"])
    ],
    "nutrition_files": _make_file_rows(XML_BODIES),
}
