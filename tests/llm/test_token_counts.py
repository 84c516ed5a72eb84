from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from tallyworks.llm import queries
from tallyworks.llm.token_counts import PRETOKEN_PATTERN, PieceAutomaton, count_tokens
from tallyworks.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_table_rows,
    split_words,
)
from tests.support import values

VOCAB_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


def count_greedy_tokens(
    pretoken: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    count, vocab = 0, initial_pieces
    while pretoken:
        if not (
            match_length := max(
                (n for n in range(1, 6) if pretoken[:n] in vocab), default=0
            )
        ):
            return None
        count, pretoken, vocab = count + 1, pretoken[match_length:], continuation_pieces
    return count


@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.booleans(),
    st.lists(st.text("abc", max_size=14), min_size=10),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, with_letters, pretokens
):
    if with_letters:
        initial_pieces, continuation_pieces = initial_pieces | set(
            "ab"
        ), continuation_pieces | set("abc")
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(pretoken) for pretoken in pretokens] == [
        count_greedy_tokens(pretoken, initial_pieces, continuation_pieces)
        for pretoken in pretokens
    ]


def test_falls_back_to_shorter_pieces_when_long_match_fails():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ","]
    )
    assert automaton.count("abcdz") == 4
    assert automaton.count("abcd") is None
    assert automaton.measure("abcdx,abcd") == (3, 1)
    assert automaton.count("a" + "b" * 500_000) == 500_001


def test_counts_tokens_for_edge_case_rows(spark):
    initial_pieces = set("abcdefghijklmnopqrstuvw") | {"one", "🙂"}
    continuation_pieces = set("abcdefghijklmnopqrstuvwxy") | {"ab", "ing"}
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        counts = [
            count_greedy_tokens(pretoken, initial_pieces, continuation_pieces)
            for pretoken in PRETOKEN_PATTERN.findall(text or "")
        ]
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                sum(count or 1 for count in counts),
                counts.count(None),
            )
        )
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert values(
        count_tokens(documents(spark, EDGE_CASE_ROWS), automaton)
    ) == sort_rows(expected)
    assert values(count_tokens(documents(spark, [(1, None)]), automaton)) == [
        (1, 0, 0, 0)
    ]
    assert values(count_tokens(documents(spark, []), automaton)) == []


def test_query_matches_wordpiece_tokenizer_with_same_vocabulary(spark, tiny_data):
    processor = SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    pieces = [
        processor.id_to_piece(n)
        for n in range(3, len(processor))
        if not processor.is_byte(n)
    ]
    vocab = [
        "[UNK]",
        *(piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces),
    ]
    model = WordPiece(
        {token: n for n, token in enumerate(vocab)},
        unk_token="[UNK]",
        max_input_chars_per_word=10**6,
    )
    expected = [
        (
            doc_id,
            sum(
                len(model.tokenize(pretoken))
                for pretoken in PRETOKEN_PATTERN.findall(text)
            ),
        )
        for doc_id, text in read_table_rows(tiny_data, "documents", "doc_id", "text")
    ]
    assert values(
        queries.word_piece_counts(spark, tiny_data), "doc_id", "n_tokens"
    ) == sorted(expected)
