"""CLI tests. Commands in ``SCRIPT`` are ordered so that later ones read the output of earlier ones."""

import json
import re

import pytest
from topicloom.cli import main

SCRIPT = """
prepare-corpus --articles {data}/train_data.parquet {words} --output {out}/corpus
prepare-keyed-corpus --articles {source} --slices 3 {words} --output {out}/keyed
train-and-report {training} --report {out}/report
train-and-score {training} --keyed-corpus {out}/keyed --model {out}/m2 --output {out}/o2 --report {out}/r2
train-and-publish {training} --method ONLINE {model} --terms-table {source}_t {keywords}
continue-training --corpus {out}/corpus {model} --iterations 1 --output {out}/m3
report-topics --model {data}/model_topics.parquet --vocabulary {out}/vocabulary.txt --report {out}/r3
publish-topics {model} --terms-table {out}/terms --keywords-table {out}/keywords
index-corpus --keyed-corpus {out}/keyed {model} --output {out}/mixtures
score-articles --articles {source} {words} {model} --table {out}/scores
publish-mixtures --mixtures {out}/mixtures --topic-count 3 --table {source}_m
relate-archive --mixtures {out}/mixtures --topic-count 3 --approximate --table {out}/related
relate-requests {requests} {searching} --table {out}/recommendations
relate-article --articleid 7 --html <p>{word} {searching} --neighbors 2 --table {out}/one
recommend {requests} {searching} {keywords} --table {out}/responses
build-index {archive} {index}
recommend-article --articleid 7 --appid 1 --html <p>{word} {words} {model} {index} {keywords}
merge-into-index {scored} {index}
search-index {scored} {index} --neighbors 1 --table {out}/merged
withdraw-from-index --ids {out}/scored {index}
search-index {scored} {index} --neighbors 1 --table {out}/withdrawn
build-key-index {archive} --key-index {out}/keys
search-key-index {scored} --topic-count 3 --key-index {out}/keys --table {out}/candidates
compact-archive {archive} --archive {out}/archive
upsert-archive {scored} --topic-count 3 --archive {out}/archive
roll-over-model --corpus {out}/corpus --keyed-corpus {out}/keyed {model} {releases} --iterations 1 --table {out}/changes
recommend-from-release {requests} {words} {releases} --table {out}/released
audit-index --articles {source} {searching} --table {out}/audit
evaluate --keyed-corpus {out}/keyed {model} --table {out}/halves
rebuild --training-articles {source} --articles {source} {requests} {words} --iterations 1 --output {out}/all
stream-prepare {requests} {words} --checkpoint-folder {out}/c1 --table {out}/s1
stream-index {requests} {words} {model} --checkpoint-folder {out}/c2 --output {out}/s2
stream-recommend {requests} {searching} {keywords} --checkpoint-folder {out}/c3 --table {out}/s3
stream-recommend-and-index {growing} --checkpoint-folder {out}/c7 --table {out}/s7 --index {out}/grown --patience 0s
stream-count-terms {requests} {words} {model} --checkpoint-folder {out}/c4 --output {out}/s4
stream-track-topics {requests} {words} {model} --checkpoint-folder {out}/c5 --output {out}/s5
stream-learn {requests} {words} {model} --checkpoint-folder {out}/c6 --output {out}/s6
train-and-save {training} --vocabulary-size -1 --double-precision --model {out}/m4 --report {out}/r4
list-versions --output {out}/archive
list-versions --output {out}/responses
"""


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["train-and-report", "--corpus", "somewhere"])
    assert "--report" in capsys.readouterr().err
