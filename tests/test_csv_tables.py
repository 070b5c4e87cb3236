"""Test CSV reading with arbitrary headers and schema inference. All lines, including corrupted ones, are synthetic."""

from cardsieve.sources.tables import read_csv

LINES = [
    '\ufeffn, "a.b" ,huge,text,none,N',
    '+1,1e999,9223372036854775808,007,,"2"',
    "",
    '-2,.5,1," say ""hi"", É ",NA,3\r',
    "1,2,3",
    "n,a.b,huge,text,none,N",
    '1,2,3,"open,,4',
    'null,4,NaN,a""b,"",',
]


def test_matches_columns_by_name_and_infers_types_across_files(spark, tmp_path):
    for name, text in {
        "a.csv": "x,y\n1,p",
        "b.csv": "y,x\nq,2.5\nshort",
        "c.csv": "x,z\n3,r",
    }.items():
        (tmp_path / name).write_text(text)
    valid_df, rejected_df = read_csv(spark, tmp_path)
    assert sorted(valid_df.collect()) == [(1.0, "p"), (2.5, "q")]
    assert sorted(rejected_df.collect()) == [
        ("b.csv", 3, "field_count", "short"),
        ("c.csv", 2, "header", "3,r"),
    ]
