"""Task-side detection of personal names, by given names, titles and context."""

from __future__ import annotations

import re

#: Given names by gender and script.  A surrogate comes from the list that holds the name, so each list is as broad for surrogates as for detection.
GIVEN_NAMES = {
    ("female", "latin"): """
        Abigail Adriana Agnes Agnès Aisha Alejandra Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amélie Amy Ana Anaïs Andrea Angela
        Angelika Anita Anja Anke Ann Anna Anne Annette Annika Antje Antonia Ashley Astrid Audrey Aurélie Barbara Beate Beatrice Beatriz Béatrice
        Bettina Betty Beverly Birgit Blanca Brenda Bridget Brigitte Brittany Camille Carla Carmen Carol Carole Caroline Carolyn Catalina Catherine
        Cécile Céline Chantal Charlotte Cheryl Chloé Christa Christiane Christina Christine Cindy Claire Clara Claudia Concepción Corinne Cristina
        Cynthia Danielle Daniela Deborah Debra Delphine Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Elaine Elena Eleanor Élodie
        Elisabeth Elise Elizabeth Elke Ellen Emily Emilia Émilie Emma Erika Esther Eva Evelyn Fatima Florence Franziska Françoise Frieda Gabriela
        Gabriele Geneviève Gerda Gertrud Gisela Gloria Greta Gudrun Hannah Hanna Heather Heidi Heike Heidrun Helen Helena Helga Hélène Hildegard
        Ilse Inés Inge Ingrid Irene Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jean Jeanne Jennifer Jessica Jill Joan
        Johanna Josefina Joyce Juana Judith Judy Julia Julie Juliette Jutta Karen Karin Karina Karolina Katharina Katherine Kathleen Kathryn Katja
        Katrin Kelly Kerstin Kimberly Kirsten Kristina Larissa Laura Lauren Laurence Léa Lena Leonie Leticia Lieselotte Linda Lisa Lorena Louise
        Lucía Lucia Lucie Lucy Luisa Madeleine Magdalena Maike Manon Manuela Margaret Margarita Margarete Margot Maria María Marianne Marie Marina
        Marion Marisol Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Mélanie Melissa Mercedes Mia Michelle Miriam Mónica Monica
        Monika Monique Montserrat Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noémie Nora Nuria Olivia Pamela Patricia Paula Pauline
        Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rocío Rosa Rosemarie Rosemary Ruth Sabine Sabrina Samantha Sandra Sandrine
        Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía Solène Sonia Sophia Sophie Stefanie Stephanie Stéphanie Susan Susana Susanne
        Suzanne Svenja Sylvia Sylvie Tamara Tanja Tatjana Teresa Theresa Thérèse Tina Ulrike Ursula Ute Valentina Valérie Vanessa Verónica Veronica
        Véronique Victoria Virginie Viviane Waltraud Wendy Yolanda Yvonne Zoé
    """.split(),
    ("male", "latin"): """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred Ali Álvaro Anders Andreas Andrés Andrew
        Ángel Anthony Antoine Antonio Arnaud Arthur Arturo Axel Barry Bastien Benedikt Benjamin Benoît Bernard Bernd Bernhard Björn Bradley Brandon
        Brian Bruce Bruno Bryan Carl Carlos César Charles Christian Christoph Christophe Christopher Claude Clemens Craig Cristian Damien Daniel
        David Dennis Denis Detlef Didier Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Dylan Eduardo Edward Emil Emilio Emmanuel Enrique
        Eric Erich Erik Ernst Esteban Étienne Eugene Fabian Fabien Felipe Felix Fernando Florian Francisco Francis Franck François Frank Franz Fred
        Frédéric Friedrich Gabriel Gary Georg George Georges Gérard Gerald Gerardo Gerhard Gilles Gonzalo Gregor Gregory Grégory Guillaume Guillermo
        Gunther Günter Günther Gustavo Guy Hans Harald Harold Hartmut Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Hervé Holger Horst
        Hugo Ibrahim Ignacio Ingo Isaac Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús
        Joachim João Joaquín Jochen Joe Joel Johann Johannes John Jonas Jonathan Jordan Jorge Jörg José Joseph Joshua Juan Jules Julien Julio Jürgen
        Justin Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Kurt Kyle Lars Larry Laurent Lawrence Léon Leon Logan Lothar Louis Luc Luca Lucas
        Ludwig Luis Lukas Lutz Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mathieu Matthew Matthias Matthieu Maurice Max
        Maxime Maximilian Michael Michel Miguel Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nicolás Niklas Noah Norbert Olaf Oliver Olivier
        Óscar Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Randy Raphaël Raúl
        Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rüdiger Rudolf Russell Ryan Salvador Samuel Santiago
        Scott Sean Sebastian Sébastien Sergio Siegfried Simon Stefan Stephan Stephen Steven Stéphane Sven Theodor Théo Thierry Thomas Thorsten Tim
        Timothy Tobias Todd Tomás Torsten Tyler Udo Ulrich Uwe Valentin Vicente Victor Víctor Vincent Volker Walter Wayne Werner Wilhelm William
        Wolfgang Xavier Yannick Yves Zachary
    """.split(),
    ("female", "cyrillic"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна Зоя Инна Ирина
        Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Светлана Софья Тамара Татьяна Юлия
    """.split(),
    ("male", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий
        Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Юрий
    """.split(),
}
GIVEN = {name: group for group, names in GIVEN_NAMES.items() for name in names}

TITLES = """
    Mr Mrs Ms Miss Mx Dr Doctor Prof Professor Sir Madam Dame Rev Reverend Capt Captain Sgt Lt Col Judge Senator
    Herr Herrn Hr Frau Fr Fräulein Doktor Professorin Monsieur Madame Mademoiselle Mme Mlle MM Docteur Professeur Maître
    Señor Señora Señorita Sr Sra Srta Don Doña Doctora Dra Profesor Profesora Signor Signora Господин Госпожа
""".split()
#: Words in capitals that follow greetings and the like without being names.
NOBODY = """
    All Colleague Colleagues Customer Customers Everybody Everyone Folks Friend Friends Guys Hiring Members Parents Reader Readers Santa Sirs Students
    Support Team The There Valued World You Your And But For From In It My No Not Of On Our That This To We What Yes
    Alle Damen Eltern Freund Freunde Freundin Gäste Herren Kollege Kollegen Kollegin Kolleginnen Kunde Kunden Kundin Leser Mitglieder Welt
    Ami Amie Amis Client Cliente Clients Collègue Collègues Lecteurs Messieurs Mesdames Tous Toutes Amigo Amiga Amigos Clientes Mundo Señores Todos
""".split()
GREETINGS = "Dear Hi Hello Hey Hallo Liebe Lieber Geehrte Geehrter geehrte geehrter Bonjour Bonsoir Salut Cher Chère Hola Estimado Estimada Querido Querida Привет Уважаемый Уважаемая".split()
CLOSINGS = """
    Regards regards wishes Sincerely sincerely faithfully Cheers Thanks Yours Grüße Grüßen Gruß Gruss Grüssen Cordialement cordialement Amicalement
    Amitiés Salutations salutations Bises Saludos saludos Atentamente atentamente Cordialmente Abrazo abrazo уважением
""".split()
#: What comes before a name in an introduction or a form, with the word that tells of it.
INTRODUCTIONS = {
    "name": "[Mm]y name(?: is|'s|’s)|(?:[Ff]irst|[Ll]ast|[Ff]ull|[Uu]ser) name:", "Name": "[Mm]ein Name ist|Name:", "heiße": "[Ii]ch heiße", "heisse": "[Ii]ch heisse",
    "appelle": "[Jj]e m['’]appelle", "nom": "[Mm]on nom est", "Nom": "Nom:", "llamo": "[Mm]e llamo", "nombre": "[Mm]i nombre es", "Nombre": "Nombre:",
    "Contact": "Contact:", "Attn": "Attn[:.]", "Signed": "Signed(?: by)?[:,]?", "зовут": "[Мм]еня зовут",
}

_LOWER = "".join(c for c in map(chr, [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000)]) if c.islower() and c.isalpha())
_LETTER = r"(?:[^\W\d_]|[̀-ͯ])"
_PART = rf"(?:[^\W\d_{_LOWER}]{_LETTER}*)"
#: A capitalised word, also with an apostrophe or hyphens, or an initial.
_WORD = rf"(?:{_PART}(?:['’-]{_PART})*)"
PARTICLES = frozenset("al bin da de del den der des di do dos du el la le los ten ter van von y zu zum zur".split())
_PARTICLE = f"(?:(?:{'|'.join(sorted(PARTICLES))}) )"
_INITIAL = rf"[^\W\d_{_LOWER}]\."
_SPACE = r"(?:[  ]|[ \t]*\n[ \t]*(?!\n))"
_NOT = rf"(?!(?:{'|'.join(NOBODY + TITLES)})\b)"
_MORE = rf"(?:{_SPACE}(?:{_INITIAL}|{_PARTICLE}{{0,3}}{_NOT}{_WORD}))"
_MORE_HERE = _MORE.replace(_SPACE, r"[  ]")
_FULL = rf"{_NOT}(?:{_INITIAL}|{_WORD}){_MORE_HERE}{{0,3}}"
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\b\.?{_SPACE})"


def any_of(words: list[str]) -> str:
    """A pattern for one of many words that looks at each letter once."""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[:1], []).append(word[1:])
    ends = by_letter.pop("", None)
    parts = [re.escape(c) + (any_of(rest) if rest != [""] else "") for c, rest in sorted(by_letter.items())]
    return f"(?:{'|'.join(parts)}){'?' if ends else ''}" if parts else ""


_GIVEN = rf"{any_of(sorted(GIVEN))}(?!\w)"
#: Names stand in the groups; what announces them is matched with them but stays.
NAMES = re.compile(
    r"(?<!\w)(?:"
    + "|".join(
        (
            rf"(?:{_TITLE}|M\. ){{1,3}}(?P<titled>{_PARTICLE}{{0,3}}{_FULL})",
            rf"(?P<name>{_GIVEN}(?:-{_PART})*{_MORE}{{1,3}})",
            rf"(?:{any_of(GREETINGS)}),? (?P<greeted>{_GIVEN}|{_FULL}(?=[ \t]*(?:[,!:;.\n]|$)))",
            rf"(?:{any_of(CLOSINGS)})(?: [^\W\d_]+){{0,2}}(?:[,.!]\s*|[ \t]*\n\s*)(?P<signed>{_FULL})(?=[ \t]*(?:[,.\n]|$))",
            rf"(?:{'|'.join(INTRODUCTIONS.values())})\s+(?P<introduced>{_FULL})",
            rf"(?:I am|I['’]m|[Tt]his is|[Ii]ch bin|[Jj]e suis|[Ss]oy) (?P<self>{_GIVEN})",
        )
    )
    + ")"
)
LETTERS = re.compile(r"[^\W\d_]+")
#: A text without any of these words holds no name that can be found.
ANNOUNCE = frozenset([*GIVEN, *TITLES, *GREETINGS, *CLOSINGS, *INTRODUCTIONS, "M"])


def names(text: str) -> list[tuple[int, int]]:
    """Places of the names in a text, and of their parts where these stand alone elsewhere in it."""
    if ANNOUNCE.isdisjoint(LETTERS.findall(text)):
        return []
    found = [m.span(m.lastgroup) for m in NAMES.finditer(text)]
    parts = {word for start, end in found for word in LETTERS.findall(text[start:end]) if len(word) > 2} - PARTICLES
    return found + [m.span() for m in LETTERS.finditer(text) if m[0] in parts] if parts else found
