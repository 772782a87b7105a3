"""Small edge-case tables for tests. All data, including the corrupt records, is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

COLUMNS = {
    "sample_manifest": "line_no study_id sample_id stage folder",
    "stage_files": "file_path file_text written_at",
    "contig_coverage": "line_id sample_id rname startpos endpos numreads covbases coverage"
    " meandepth meanbaseq meanmapq written_at",
    "contig_bins": "line_id sample_id contig bin written_at",
    "bin_summaries": "line_id sample_id bin bin_set unique_scgs redundant_scgs bin_score"
    " scg_completeness scg_redundancy written_at",
    "genome_taxonomy": "line_id user_genome classification closest_genome_reference"
    " closest_genome_ani other_related_references written_at",
    "sample_registry": "sample_id study_id subject_id arm biome collected_on run_accession",
    "accession_lines": "line_no line_text",
    "read_files": "file_name size_bytes written_at",
}
TYPES = {
    "line_no": pa.int64(),
    "line_id": pa.int64(),
    "size_bytes": pa.int64(),
    "written_at": pa.timestamp("us", "UTC"),
    "collected_on": pa.date32(),
}

SAMPLE_IDS = ["", "NA", "_s", "s 1", "ß5", *(f"S{i}" for i in range(25))]
CONTIG_IDS = ["", "*", " c1", "C1", *(f"c{i}" for i in range(56))]
BIN_IDS = [
    "",
    "B.2",
    "b.10",
    'b"q\t',
    "\N{MICROBE}",
    "\uffee",
    *(f"b.{i}" for i in range(9)),
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "12d",
    "1_0",
    "1,200",
    "0x10",
    "1e999",
    "١٢",
    "5\u2028",
    ".",
]
EDGE_CASE_NUMBERS = ["0", "-0", "-1", " 12 ", "+12", "12.", ".5", "1e3", "\t7\n"]
RUN_IDS = ["R1", "R1_1", "r1", "R2", "R3", "R4", "R5", "R6", "R7", "R8\xa0", "R9#x"]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    return write_tables(folder, _EdgeCaseTableGenerator(seed).tables())


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, {name: [] for name in COLUMNS})


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        columns = COLUMNS[name].split()
        schema = pa.schema(
            (column, TYPES.get(column, pa.string())) for column in columns
        )
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


class _EdgeCaseTableGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        manifest, files = self.delivery()
        coverage_keys = [
            (s, c)
            for s in [None, *SAMPLE_IDS]
            for c in self.choices([None, *CONTIG_IDS], k=70)
        ]
        run_lines = [
            "",
            " \r",
            "# note",
            " #R1",
            "R 2\r",
            "\x0bR3\x0c",
            "R404",
            *RUN_IDS,
        ]
        suffixes = ["_1.fastq", "_2.fastq", ".fastq", "_3.fastq", ".fastq.tmp"]
        return {
            "sample_manifest": manifest,
            "stage_files": [
                (path, text, self.instant()) for path, text in files.items()
            ],
            "contig_coverage": self.loaded(
                [self.coverage(*key) for key in coverage_keys]
            ),
            "contig_bins": self.loaded(
                [
                    (pick(SAMPLE_IDS[3:8]), pick(CONTIG_IDS[:48]), pick(BIN_IDS))
                    for _ in range(70)
                ]
            ),
            "bin_summaries": self.loaded([self.summary() for _ in range(40)]),
            "genome_taxonomy": self.loaded(
                [(*self.call(), self.related()) for _ in range(60)]
            ),
            "sample_registry": [
                self.registration(sample) for sample in [*SAMPLE_IDS[:-2], "unused"]
            ],
            "accession_lines": [(i**4, self.choice(run_lines)) for i in range(1, 90)],
            "read_files": [
                (
                    self.choice(["", "X", *RUN_IDS]) + self.choice(suffixes),
                    size,
                    self.instant(),
                )
                for size in self.choices([-1, 0, 7, 9], k=80)
            ],
        }

    def pick(self, options: list):
        return None if self.random() < 0.06 else self.choice(options)

    def number(self, default) -> str | None:
        return (
            self.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
            if self.random() < 0.12
            else str(default)
        )

    def instant(self) -> datetime:
        offset = timedelta(
            days=7 * self.randint(-3, 1), microseconds=self.choice([-1, 0, 0, 1])
        )
        return datetime(2025, 1, 1, tzinfo=UTC) + offset

    def loaded(self, rows: list[tuple]) -> list[tuple]:
        records = [(3 * i + 1, *row, self.instant()) for i, row in enumerate(rows)]
        records += self.choices(records, k=len(records) // 8) + [records[0]] * 3
        return self.sample(records, len(records))

    def coverage(self, sample: str | None, contig: str | None) -> tuple:
        base_depth = 2 ** (SAMPLE_IDS.index(sample) % 9) if sample else 0
        depth = (
            base_depth
            * self.choice([1, 1, 1.25])
            * (5 if contig in CONTIG_IDS[::7] else 1)
        )
        length = "1e30" if contig == "c3" else 100 * (1 + len(contig or ""))
        reads = base_depth * self.randrange(40)
        covered_bases = self.randrange(330)
        metrics = (1, length, reads, covered_bases, 50, depth, 30, 60)
        return sample, contig, *map(self.number, metrics)

    def summary(self) -> tuple:
        metric_options = (
            [0, 40, 51],
            [0, 3],
            [-0.5, 0, 0.5, 0.9],
            [49, 50, 90, 95],
            [0, 5, 9, 10],
        )
        values = [self.number(self.choice(options)) for options in metric_options]
        return (
            self.pick(SAMPLE_IDS[3:8]),
            self.pick([*BIN_IDS, "lost"]),
            "binner",
            *values,
        )

    def call(self) -> tuple:
        taxa = [
            "Bacteria",
            self.choice(["Alpha", "alpha", 'a.b`"\t', " ", ""]),
            *(self.choice(["One", "Two", "a__b"]) for _ in range(3)),
            self.choice(["", "É", *"GHIJKLMN"]),
            self.choice(["", *"stuvwxyz"]),
        ]
        tokens = [f"{prefix}__{taxon}" for prefix, taxon in zip("dpcofgs", taxa)]
        variants = [
            tokens[::-1],
            tokens[:5],
            [*tokens, "junk", " g__X", "S__X", "s__late"],
            [""],
        ]
        lineage = ";".join(self.choice(variants + [tokens] * 8))
        genome = self.pick([*BIN_IDS[:-1], "b.1.fa"])
        ani = self.number(self.choice([94.9, 95, 99]))
        return (
            genome,
            self.pick([lineage] * 5 + ["Unclassified"]),
            self.known_genome(),
            ani,
        )

    def known_genome(self) -> str | None:
        return self.pick(["", " K1 ", "b.1", *(f"K{i}" for i in range(12))])

    def related(self) -> str | None:
        entries = [
            f" {self.known_genome()}, s__x, 95, {self.number(96)}, 0.5",
            "K1, s__x, 95",
            "",
        ]
        return self.pick([";".join(self.choices(entries, k=3))])

    def registration(self, sample: str) -> tuple:
        return (
            sample,
            self.pick(["", "007", "007", "a/b=%é", "a/b=%é", "unknown"]),
            self.pick(["", "P1", "P2"]),
            self.pick(["treated", "control"] * 5 + ["Treated"]),
            self.pick(["gut", "gut", "soil", ""]),
            self.pick(
                [
                    date(2024, 12, 31),
                    date(2025, 1, 1),
                    date(2025, 1, 31),
                    date(2025, 4, 2),
                ]
            ),
            self.pick(["", *RUN_IDS]),
        )

    def delivery(self) -> tuple[list[tuple], dict[str, str]]:
        manifest_rows, files = [], {
            "stray/notes.txt": "é",
            "top_coverage.tsv": "rname\nc\n",
        }
        for i, sample in enumerate(SAMPLE_IDS):
            folder = self.choice(
                ["run [1]", "a+b, 5%", "_x/{y}*", 'é"\n', f"plain/{i}"]
            )
            for stage in [
                "BINNING",
                "COVERAGE",
                "GTDBTK",
                "MAPSTATS",
                self.pick(["", "BINNING "]),
            ]:
                manifest_folder = self.pick([folder] * 8 + [folder + "//", "", "gone"])
                row = (
                    self.pick(["", "A", "A", "A", "B"]),
                    self.pick([sample]),
                    stage,
                    manifest_folder,
                )
                manifest_rows += [row] * self.choice([1, 1, 1, 1, 2])
            files.update(
                {f"{folder}/{name}": text for name, text in self.files(sample).items()}
            )
            if sample:
                summary_file = f"{sample}_DASTool_summary.tsv"
                files[f"A/{sample}/binning/{summary_file}"] = files[
                    f"{folder}/{summary_file}"
                ]
        return [(2 * i + 5, *row) for i, row in enumerate(manifest_rows)], files

    def files(self, sample: str) -> dict[str, str]:
        contigs = self.sample(CONTIG_IDS, 5)
        bins = self.sample(BIN_IDS, 3) + [f"{sample}.1", "N/A"]
        mapstats_lines = [
            "a=1",
            " b = x=y \r",
            "c=",
            "",
            "  # note",
            "=",
            "a=1",
            "oops",
        ]
        return {
            f"{sample}_DASTool_contig2bin.tsv": self.tsv(
                [(c, self.pick(bins)) for c in contigs]
            ),
            f"{sample}_DASTool_summary.tsv": self.tsv(
                [(self.pick(bins), self.number(self.random()), "NA") for _ in range(5)],
                [
                    self.choice(["bin"] * 7 + ["name"]),
                    "bin_score",
                    self.choice(["bin_set", "bin"]),
                ],
            ),
            f"{sample}_coverage.tsv": self.tsv(
                [
                    (c, self.number(100), self.number(self.randrange(9)), "x")
                    for c in contigs
                ],
                [
                    "#" * self.randrange(3) + "rname",
                    "endpos",
                    "numreads",
                    self.pick(["a.b", "RNAME"]),
                ],
            ),
            "gtdbtk.bac120.summary.tsv": self.tsv(
                [(*self.call(), 'said "hm"\r\n\n twice') for _ in range(5)],
                [*COLUMNS["genome_taxonomy"].split()[1:5], "warnings"],
            ),
            f"{sample}_mapstats.txt": "\n".join(self.choices(mapstats_lines, k=4)),
        }

    def tsv(self, rows: list[tuple], header: list[str] | None = None) -> str:
        def format_field(value: str | None) -> str:
            value = value or ""
            needs_quotes = set(value) & set("\t\r\n") or self.random() < 0.1
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        step = self.choice([1, -1]) if header else 1
        lines = [
            "\t".join(map(format_field, row[::step]))
            for row in ([header] if header else []) + rows
        ]
        lines.insert(self.randint(0, 2), self.choice(["", "  "]))
        lines += self.choice(
            [[]] * 9 + [["short"], ["\t"], ['"a"b'], ['"open'], ["x\t" * 9]]
        )
        newline = self.choice(["\n", "\r\n"])
        text = (
            self.choice(["", "", "\ufeff"])
            + newline.join(lines)
            + self.choice(["", newline])
        )
        return self.choice([text] * 14 + ["", " \n"])
