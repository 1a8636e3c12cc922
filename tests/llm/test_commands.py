from tallymill import cli
from tallymill.llm.__main__ import JOBS
from tallymill.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tallymill.sinks.versions import get_published_path
from tests.comparing import assert_rows
from tests.llm.corpora import make_numbered_documents


def test_command_reads_output_of_previous_command(spark, tmp_path):
    make_numbered_documents(spark, ["a b c", "a  b c", "d"]).write.parquet(
        f"{tmp_path}/raw"
    )
    for command in (
        f"drop-exact-copies --source {tmp_path}/raw --output {tmp_path}/unique",
        f"pack --source {tmp_path}/unique --tokenizer {get_tokenizer_path(WORD_TOKENIZER)} --output {tmp_path}/packed",
    ):
        assert cli.run(spark, cli.build_parser(JOBS).parse_args(command.split())) == 0
    packed_df = spark.read.parquet(get_published_path(spark, f"{tmp_path}/packed"))
    assert_rows(packed_df.select("doc_ids", "offsets"), [([0, 2], [0, 4])])
