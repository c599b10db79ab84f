SELECT * EXCLUDE (body) FROM ${classified_answers}
