SELECT record_id, mode, target, fold, structured_prediction, text_prediction, model_gap FROM ${usable_guesses}
