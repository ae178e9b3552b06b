"""Common given names of English, French, German, Spanish, Italian and Russian speakers.

Each name stands in one list only, so that within its list it has exactly one counterpart.
"""

from __future__ import annotations

_FEMALE = """
Abigail Ada Adela Adele Adriana Agatha Agnes Aisha Alana Alba Alejandra Alessandra Alessia Alexandra Alexandria Alice
Alicia Alina Alison Allison Alma Amalia Amanda Amélie Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina
Anita Anja Anke Ann Anna Anne Annette Annie Annika Antje Antoinette Antonia Ashley Astrid Audrey Aurora Aurélie Ava
Barbara Beatrice Beatriz Belinda Bernadette Bertha Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Brigitte
Britta Brittany Camila Camille Candace Carla Carmen Carol Carole Caroline Carolyn Carrie Catalina Catherine Cathy
Cecilia Céline Chantal Charlotte Cheryl Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara
Claudia Clémence Colette Colleen Concepción Connie Corinna Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle
Darlene Deborah Debra Delphine Denise Diana Diane Dolores Donna Dora Doreen Doris Dorothea Dorothy Edith Edna Eileen
Elaine Eleanor Elena Eleonora Elisa Elisabeth Élise Eliza Elizabeth Elke Ella Ellen Élodie Elsa Elsie Elvira Emilia
Émilie Emily Emma Erica Erika Erin Esmeralda Estelle Esther Esperanza Ethel Eugenia Eunice Eva Eveline Evelyn Fatima
Federica Felicia Fiona Franziska Francesca Françoise Frida Frieda Friederike Gabriela Gabriele Gabriella Gabrielle
Geneviève Geraldine Gertrude Gina Giovanna Gisela Giulia Gladys Gloria Greta Gretchen Guadalupe Gwendolyn Hanna Hannah
Harriet Hazel Heather Heidi Heike Helen Helena Helene Hélène Helga Henrietta Hilda Hildegard Ida Ilse Imogen Ines Inés
Inge Ingeborg Ingrid Irene Irina Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine
Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Jocelyn Johanna Josefina Josephine
Joséphine Joyce Juana Juanita Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Katarina Kate
Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristin
Kristina Lara Larissa Laura Lauren Laurence Lea Léa Leah Lena Leonie Leonor Leslie Leticia Lillian Lina Linda Lisa Liv
Loretta Lorraine Louise Lourdes Lucia Lucía Lucie Lucille Lucinda Lucy Luisa Luise Lydia Lynn Mabel Madeleine Madison
Magdalena Maike Manon Manuela Marcela Margaret Margarete Margarita Margot Marguerite Maria María Mariana Marianne Marie
Marilyn Marina Marion Marisol Marlene Marta Martha Martina Martine Mary Mathilde Matilda Maureen Megan Melanie Mélanie
Melinda Melissa Mercedes Mia Michaela Michele Michèle Michelle Mildred Miranda Miriam Molly Mona Monica Monika Monique
Montserrat Muriel Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Nicola Nicole Nina Noemi Nora Norma Olga Olivia
Pamela Patricia Patrizia Paula Pauline Penelope Petra Phyllis Pilar Priscilla Rachel Ramona Raquel Rebecca Regina Renata
Renate Renée Rhonda Rita Roberta Robin Rocío Rosa Rosalie Rosario Rosemary Rosie Roxanne Ruth Sabine Sabrina Sally
Samantha Sandra Sandrine Sara Sarah Selina Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía
Solange Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Susan Susana Susanna Susanne Suzanne Svenja
Svetlana Sybil Sylvia Sylvie Tamara Tanja Tanya Tara Tatiana Teresa Thea Thelma Theresa Thérèse Tiffany Tina Tracy
Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Verónica Veronica Veronika Véronique Vicki
Victoria Vivian Viviane Wanda Wendy Wilhelmine Wilma Ximena Yolanda Yvette Yvonne Zoe Zoé
Amber Carmine Crystal Daisy Dawn Eve Faith Grace Hope Iris Ivy Jade Joy Lily Olive Pat Pearl Penny Rose Ruby Sue Violet
"""

_MALE = """
Aaron Abdul Abraham Achim Adam Adolfo Adrian Adrien Ahmed Alain Alan Albert Alberto Alec Alejandro Alessandro Alex
Alexander Alexandre Alexei Alfonso Alfred Alfredo Ali Allan Allen Alonso Álvaro Alvin Amir Anders Andre André Andreas
Andrés Andrew Andy Angelo Anthony Antoine Anton Antonio Armando Arnaud Arne Arnold Arthur Arturo Axel Barry Bastian
Baptiste Ben Benedikt Benjamin Benoît Bernard Bernardo Bernd Bernhard Bertrand Björn Bob Bobby Boris Bradley Brandon
Brendan Brian Bruce Bruno Bryan Byron Calvin Cameron Carl Carlo Carlos Carsten Cédric César Charles Charlie Chris
Christian Christoph Christophe Christopher Claude Claudio Clément Clifford Clyde Colin Connor Conrad Craig Curtis Cyril
Damien Dan Daniel Daniele Danny Dario Darren David Davide Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich
Dimitri Dirk Dmitri Dominic Dominik Dominique Donald Douglas Duncan Dustin Dwight Dylan Eberhard Eddie Edgar Edmund
Eduardo Edward Edwin Elias Elijah Elliott Emanuel Emil Émile Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest
Ernesto Esteban Ethan Étienne Eugene Eugène Evan Fabian Fabien Fabio Federico Felipe Felix Félix Ferdinand Fernando
Florian Francesco Francis Francisco Franck François Franz Fred Frederic Frédéric Frederick Friedrich Fritz Gabriel Gareth
Gary Gaston Gavin Geoffrey Georg George Georges Gerald Gérard Gerardo Gerd Gerhard Gilbert Gilles Giorgio Giovanni
Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregory Guido Guillaume Guillermo Günter Günther Gustav Gustavo Hans
Harald Harold Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry
Herbert Hermann Holger Horst Howard Hubert Hugh Hugo Ian Ibrahim Ignacio Igor Ingo Isaac Isaiah Ivan Iván Jaime Jake
Jakob Jacob Jacques Jamal James Jan Jared Jason Javier Jeff Jeffrey Jens Jérémy Jeremy Jermaine Jerome Jérôme Jerry
Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge
José Jose Joseph Josh Joshua Juan Jules Julian Julien Julio Julius Jürgen Justin Kai Karl Karsten Kaspar Keith Ken
Kenneth Kevin Klaus Konrad Konstantin Kurt Kyle Larry Lars Laurent Lawrence Lee Leo Léon Leon Leonard Leonardo Leonhard
Leopold Leroy Levi Lewis Liam Lionel Loïc Lorenz Lorenzo Louis Luc Luca Lucas Luigi Luis Lukas Luke Lutz Malcolm Manfred
Manuel Marc Marcel Marcelo Marco Marcos Marcus Mario Marius Markus Martin Martín Marvin Mateo Mathias Mathieu Matteo
Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Melvin Michael Michel Miguel Mikhail Mike Milan Mitchell
Mohamed Mohammed Moritz Muhammad Nathan Nathaniel Neil Nicholas Nick Nico Nicolas Nicolás Nigel Niklas Nikolai Nils Noah
Noel Noël Norbert Norman Olaf Oleg Oliver Olivier Omar Orlando Oscar Óscar Oskar Otto Owen Pablo Pascal Patrice Patrick
Paul Paulo Pavel Pedro Per Peter Phil Philip Philipp Philippe Phillip Pierre Pietro Quentin Rafael Rainer Ralf Ralph
Ramón Randall Randy Raphael Raphaël Raúl Raymond Reinhard Reinhold Rémi Renato René Ricardo Riccardo Richard Rick Robert
Roberto Rodney Rodolfo Rodrigo Roger Roland Rolf Romain Roman Ronald Ronnie Ross Roy Rubén Rudolf Rüdiger Rudy Rupert
Russell Ryan Salvador Salvatore Sam Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Serge Sergei Sergio Seth
Shane Shaun Shawn Sidney Siegfried Sigmund Silvio Simon Stanley Stefan Stefano Stephan Stéphane Stephen Steve Steven
Stuart Sven Tariq Ted Terence Terry Theo Theodor Theodore Théo Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd
Tom Tomás Tommy Tony Torsten Travis Trevor Tristan Tyler Udo Ulrich Uwe Valentin Vicente Victor Víctor Vincent Vincenzo
Vladimir Volker Walter Warren Wayne Werner Wesley Wilfried Wilhelm William Winston Wolfgang Xavier Yann Yannick Yuri Yves
Zachary
Art Bill Chase Dean Drew Earl Ernst Frank Gene Grant Guy Hunter Jack Mark Mason Miles Ray Rich Rob Will Wolf
"""

_FEMALE_CYRILLIC = """
Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вероника Виктория Галина
Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Людмила
Маргарита Марина Мария Марья Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара
Татьяна Ульяна Юлия Яна Вера Любовь
"""

_MALE_CYRILLIC = """
Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артем Артур Богдан Борис Вадим Валентин Валерий Василий
Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений
Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр Ростислав Руслан
Семён Сергей Станислав Степан Тимофей Тимур Фёдор Федор Эдуард Юрий Яков Ярослав Роман Лев
"""

GIVEN_NAMES = {
    ("female", "latin"): tuple(_FEMALE.split()),
    ("male", "latin"): tuple(_MALE.split()),
    ("female", "cyrillic"): tuple(_FEMALE_CYRILLIC.split()),
    ("male", "cyrillic"): tuple(_MALE_CYRILLIC.split()),
}
"""Given names by gender and script; a name is replaced by another of its own list."""

WORD_NAMES = tuple(
    "Amber Art Bill Carmine Chase Christian Crystal Daisy Dawn Dean Drew Earl Ernst Eve Faith Frank Gene Grace Grant Guy"
    " Hope Hunter Iris Ivy Jack Jade Jan Joy Lily Mark Mason Mercedes Milan Miles Norma Olive Pat Pearl Penny Per Ray Rich"
    " Rob Roman Rosa Rose Ruby Sue Violet Will Wolf Вера Лев Любовь Надежда Роман".split()
)
"""Those that are also ordinary words: they count as names only before a surname."""
