"""Load the vocabulary and settings from a SentencePiece model file."""

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

from edgemeter.errors import InvalidArgumentError

SPACE_MARK = "▁"
# Text that any normalizer other than the identity would change.
_NORMALIZER_PROBE = "A  ﬁ é\t\n "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its encoder settings. Pieces are stored with plain spaces.

    `scores` holds merge priorities if `merges` is true (BPE), and log probabilities otherwise.
    `byte_ids` maps each byte to its fallback id, used for out-of-vocabulary characters. `prefix`
    is prepended to every non-empty text.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    merges: bool
    prefix: str = " "


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a lossless unigram or BPE model. It must have byte fallback and no normalizer."""
    path = path or default_model_path()
    processor = SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    normalized = processor.normalize(_NORMALIZER_PROBE).replace(SPACE_MARK, " ")
    if not (
        all(map(processor.is_byte, byte_ids)) and normalized.endswith(_NORMALIZER_PROBE)
    ):
        raise InvalidArgumentError(f"{path} normalizes text or has no byte fallback")
    all_ids = list(range(processor.vocab_size()))
    predicates = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    special_mask = map(any, zip(*(predicate(all_ids) for predicate in predicates)))
    ids = {
        piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, piece, is_special in zip(
            all_ids, processor.id_to_piece(all_ids), special_mask
        )
        if not is_special
    }
    scores = dict(zip(ids, processor.get_score(list(ids.values()))))
    prefix = normalized.removesuffix(_NORMALIZER_PROBE)
    return PieceModel(ids, scores, byte_ids, _is_bpe_model(processor), prefix)


def default_model_path() -> str:
    """Return the path of the 32,000-piece model under the $TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InvalidArgumentError("give the path of a model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support.

    The library does not expose the model type directly.
    """
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
