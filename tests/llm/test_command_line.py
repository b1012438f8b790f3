from tests.builders import make_df, collect_sorted
from trialmart.llm.__main__ import main


def test_writes_query_result_to_output_folder(spark, tmp_path):
    # Synthetic conversation turns.
    turns = [(7, 0, "user", "Hello?"), (7, 1, "assistant", "> Hello?\nHi.")]
    conversations = make_df(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", turns
    )
    conversations.write.parquet(str(tmp_path / "conversations.parquet"))
    main(["conversation_chats", str(tmp_path), str(tmp_path / "chats")])
    expected_chat = "<|user|>\nHello?<|end|>\n<|assistant|>\nHi.<|end|>\n"
    assert collect_sorted(spark.read.parquet(str(tmp_path / "chats"))) == [
        (7, 1, 1, 0, None, 2, expected_chat)
    ]
