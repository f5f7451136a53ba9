"""A common interface for ``tokenizers`` and ``sentencepiece`` tokenizer files.

Encoders are broadcast once per executor and return the same token IDs as the underlying library,
without BOS, EOS or other added tokens, truncation or padding. ``reach`` is the number of characters
that splitting a text can affect beyond the unit containing the split. ``wordwise`` is true if no
token can span a word and the space that follows it.
"""

import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortloom.llm.batches import run_offsets

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Number of characters that common pre-tokenizer patterns look ahead past a word.
_LOOKAHEAD = 4


class TokenUnits(NamedTuple):
    """Token IDs grouped into units. From each unit on, encoding is independent of earlier text.

    Unit ``i`` covers the characters ``starts[i]:ends[i]`` and has ``ids[bounds[i]:bounds[i + 1]]``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_units(
    ids: Sequence[int], offsets: Sequence[tuple], unit_ids: Sequence[int]
) -> TokenUnits:
    spans = np.array(offsets, np.int64).reshape(-1, 2)
    bounds = run_offsets(np.array(unit_ids))
    return TokenUnits(
        np.array(ids, np.int32), bounds, spans[bounds[:-1], 0], spans[bounds[1:] - 1, 1]
    )


class PieceEncoder:
    """SentencePiece encoder. Units are pieces, with one character's byte pieces grouped together."""

    def __init__(self, spark: SparkSession, model_path: Path) -> None:
        processor = SentencePieceProcessor(model_file=str(model_path))
        self._shared = spark.sparkContext.broadcast(processor)
        pieces = processor.id_to_piece(list(range(len(processor))))
        self.reach = max(map(len, pieces))
        stripped_pieces = "".join(piece.lstrip(SPACE_MARKER) for piece in pieces)
        preserves_spaces = (
            processor.normalize(" a ") == f"{SPACE_MARKER * 2}a{SPACE_MARKER}"
        )
        self.wordwise = preserves_spaces and not {" ", SPACE_MARKER} & set(
            stripped_pieces
        )

    @property
    def splices(self) -> bool:
        """Whether two encodings can be spliced at a shared unit.

        False for unigram models, which score segmentations over the entire text.
        """
        try:
            self._shared.value.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            return True
        return False

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        return self._shared.value.encode_as_numpy(texts, num_threads=1)

    def units(self, text: str) -> TokenUnits:
        """Encode one text into token units with their character offsets."""
        encoding = self._shared.value.encode_as_offset_mapping(text)
        return _build_units(
            encoding["ids"],
            encoding["offsets"],
            [start for start, _ in encoding["offsets"]],
        )

    def spellings(self) -> list[bytes]:
        """Return the byte sequence for each token ID."""
        processor = self._shared.value
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]


class WordEncoder:
    """Encoder for a ``tokenizers`` file. Units are the words produced by its pre-tokenizer."""

    splices = True

    def __init__(
        self, spark: SparkSession, model_path: Path, plain_specials: bool
    ) -> None:
        tokenizer = Tokenizer.from_file(str(model_path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._shared = spark.sparkContext.broadcast(tokenizer)
        self._plain_specials = plain_specials
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.reach = (
            max((len(token.content) for token in added_tokens), default=0) + _LOOKAHEAD
        )
        self.wordwise = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(plain_specials and token.special for token in added_tokens)
        )

    def _open(self) -> Tokenizer:
        # Each Spark task has one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._shared.value
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        encodings = self._open().encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def units(self, text: str) -> TokenUnits:
        """Encode one text into token units with their character offsets."""
        encoding = self._open().encode(text, add_special_tokens=False)
        return _build_units(encoding.ids, encoding.offsets, encoding.word_ids)

    def spellings(self) -> list[bytes]:
        """Return the byte sequence for each token ID in a byte-level vocabulary."""
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        tokenizer = self._open()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return [
            (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]


Encoder = PieceEncoder | WordEncoder


def resolve_tokenizer_file(path: str | None, default: str) -> Path:
    """Resolve local ``path``, or ``default`` in ``$TOKENIZER_DIR``, enforcing the broadcast limit."""
    model_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
    if model_path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be sent to every executor")
    return model_path


def load_encoder(
    spark: SparkSession,
    path: str | None = None,
    default: str = PIECE_MODEL,
    plain_specials: bool = False,
) -> Encoder:
    """Load an encoder from a ``.json`` or ``.model`` file.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    SentencePiece always behaves this way.
    """
    model_path = resolve_tokenizer_file(path, default)
    if model_path.suffix == ".json":
        return WordEncoder(spark, model_path, plain_specials)
    if model_path.suffix == ".model":
        return PieceEncoder(spark, model_path)
    raise ValueError(f"{model_path} is neither a .json nor a .model file")
